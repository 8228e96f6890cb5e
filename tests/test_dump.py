"""Tests for importing MySQL dumps. All dumps and personal data are synthetic."""

import random
from datetime import date, datetime
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from chartferry.cli import main
from chartferry.sources.dump import Dump, import_dump
from chartferry.sources.dump_syntax import Definition, MalformedDump, parse_literal
from tests.comparison import to_multiset

NOTES_DDL = "CREATE TABLE `notes` (\n  `id` int NOT NULL,\n  `body` text\n);\n"
PRACTICE_DUMP = r"""-- MariaDB dump 10.19
/*!40101 SET NAMES utf8mb4 */;
DROP TABLE IF EXISTS `visit`;
CREATE TABLE `visit` (
  `room` int(10) unsigned NOT NULL COMMENT 'a (comment), it''s unsigned',
  `slot` bigint(20) NOT NULL,
  `state` tinyint(1) DEFAULT '1',
  `day` date DEFAULT '0000-00-00',
  `at` datetime(6) DEFAULT NULL,
  `fee, €` decimal(12,2) DEFAULT NULL,
  `note` enum('a,b',')') DEFAULT NULL,
  PRIMARY KEY (`room`,`slot`),
  KEY `by_note` (`note`(5))
) ENGINE=InnoDB;
LOCK TABLES `visit` WRITE;
INSERT INTO `visit` VALUES (4000000000,1,3,'0000-00-00','2021-03-14 02:30:00.000001',-1.50,'');
INSERT INTO `visit` VALUES (1,2,-128,'2023-02-30','0000-00-00 00:00:00',NULL,'NULL');
INSERT INTO `visit` VALUES
(1,3,NULL,'1500-02-28',NULL,0.00,NULL),
(1,4,1,NULL,'2020-00-15 10:00:00',7,'é\'''\"\\n\n\r\0\Z\%),(');
UNLOCK TABLES;
DELIMITER ;;
/*!50003 CREATE*/ /*!50003 TRIGGER logged AFTER INSERT ON visit FOR EACH ROW BEGIN
SET @n = 1;
INSERT INTO `visit` VALUES (9,9,9,NULL,NULL,NULL,NULL);
INSERT INTO log VALUES (NEW.slot);
END */;;
DELIMITER ;
-- An empty table, and one with bytes;
CREATE TABLE `un/used` (`id` int, `day` date);
CREATE TABLE scan (id int PRIMARY KEY, twice int GENERATED ALWAYS AS (2 * id),
  image blob, seen bit(3));
INSERT INTO scan (`seen`, `id`, `image`) VALUES (b'101',1,0xFF00),(_binary '\n',2,_binary 'RAW\0');
-- Dump completed on 2024-01-15
"""


def write_dump(tmp_path, text: str) -> str:
    (tmp_path / "dump.sql").write_bytes(text.encode().replace(b"RAW", b"\xff\x85"))
    return str(tmp_path / "dump.sql")


def test_single_file_is_read_in_parallel_across_arbitrary_split_boundaries(
    spark, tmp_path
):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("ab'\\\n;),(é😀n", k=rng.randint(0, 30)))
        for _ in range(3_000)
    ]
    texts[7] = "long 'text'\n" * 20_000
    escapes = str.maketrans({"\\": "\\\\", "'": "\\'", "\n": "\\n"})
    rows = [f"({n},'{text.translate(escapes)}')" for n, text in enumerate(texts)]
    inserts = (
        f"INSERT INTO notes VALUES {','.join(rows[n::1_000])};\n" for n in range(1_000)
    )
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", 10_007)
    dump_path = write_dump(tmp_path, NOTES_DDL + "".join(inserts).strip())
    notes_df = Dump(small_split_session, dump_path).read("notes").rows
    assert to_multiset(notes_df) == to_multiset(enumerate(texts))
    assert len(notes_df.inputFiles()) > 8


@pytest.mark.parametrize(
    ("rest", "reason"),
    [
        ("INSERT INTO `notes` VALUES (1,'a'),(2,'b')", "last statement has no end"),
        (
            "-- MySQL dump 10.13\nINSERT INTO `notes` VALUES (1,'a');\n",
            "lacks the closing line",
        ),
        (
            "INSERT INTO notes VALUES (1,'a'),(2,'cut\nUNLOCK TABLES;\n",
            r"row 2 of notes, at: \(2,",
        ),
        ("INSERT INTO `notes` VALUES (1,'a'),;\n", "malformed in row 2"),
        (
            "LOCK TABLES `no\nINSERT INTO `notes` VALUES (1,'a');\n",
            "malformed at: LOCK",
        ),
        ("ERT INTO `notes` VALUES (1,'a');\n", "malformed at: ERT"),
        ("INSERT INTO `notes` VALUES (1,'a'),(2);\n", "has 1 values for 2 columns"),
        ("INSERT INTO `notes` (`id`) VALUES (1);\n", "differ from it in body"),
        ("INSERT INTO `other` VALUES (1);\n", "rows for other, but does not define it"),
        (NOTES_DDL, "defined twice"),
    ],
)
def test_malformed_dump_is_rejected_before_any_write(spark, tmp_path, rest, reason):
    with pytest.raises(MalformedDump, match=reason):
        import_dump(
            spark, write_dump(tmp_path, NOTES_DDL + rest), str(tmp_path / "tables")
        )
    assert not (tmp_path / "tables").exists()


@pytest.mark.parametrize(
    ("row", "reason"),
    [("('x','a')", "notes.id .* no int: 'x'"), ("(1,'RAW')", "no UTF-8 text")],
)
def test_convert_fails_on_value_invalid_for_column_type(spark, tmp_path, row, reason):
    dump_path = write_dump(tmp_path, f"{NOTES_DDL}INSERT INTO notes VALUES {row};\n")
    with pytest.raises(PySparkException, match=reason):
        main(["convert", dump_path, str(tmp_path / "tables")], spark)


def test_truncated_ddl_and_unknown_column_types_are_rejected():
    with pytest.raises(MalformedDump, match="definition of t is cut off"):
        Definition.of("CREATE TABLE t (a int, b decimal(4,2)")
    with pytest.raises(MalformedDump, match="t.a has the unknown type money"):
        Definition.of("CREATE TABLE t (a money)")


def test_plain_literals_skip_unescaping(spark):
    literals = spark.createDataFrame(
        [("'a, b'",), ("''",), ("'NULL'",), ("NULL",)], "text string"
    )
    with patch(
        "chartferry.sources.dump_syntax._unescaped", return_value=F.lit("searched")
    ):
        parsed_df = literals.select(
            parse_literal(F.col("text"), "string", "notes.body")
        )
    assert to_multiset(parsed_df) == to_multiset([("a, b",), ("",), ("NULL",), (None,)])
