WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS body, length(body) AS n, sha256('1:' || doc_id) AS digest,
           [CAST('0x' || substr(digest, i, 8) AS BIGINT) FOR i IN [1, 9, 17, 25]] AS h
    FROM documents
), cut AS (
    SELECT *,
           least(h[1] % (n + 1), h[2] % (n + 1)) AS low,
           greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
           '<P>' || substr(body, 1, low) AS marked_prefix,
           '<M>' || substr(body, low + 1, high - low) AS marked_middle,
           '<S>' || substr(body, high + 1) AS marked_suffix,
           CASE WHEN n = 0 OR regexp_matches(body, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
                WHEN h[4] % 100 < 20 THEN 'spm'
                ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form,
       if(form = 'plain', NULL, low) AS prefix_chars,
       if(form = 'plain', NULL, high - low) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN marked_prefix || marked_suffix || marked_middle
                        WHEN 'spm' THEN marked_suffix || marked_prefix || marked_middle
                        ELSE body END) AS output_sha256,
       sha256(body) AS restored_sha256
FROM cut
