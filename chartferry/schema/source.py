"""Table schemas for the source system."""

from chartferry.schema.table import Table

LINK_STACK = "source_tie"
LOOKUP_STACK = "source_lookup"

_TABLES = (
    Table(
        "person",
        "person_id bigint, salute string, first_name string, middle_name string, "
        "last_name string, birthday date, death_date date, pop_sex int, phone1 string, "
        "phone2 string, phone3 string, email string, address_id bigint",
    ),
    Table("patient", "patient_id bigint, person_id bigint, patient_notes string"),
    Table(
        "address",
        "address_id bigint, address1 string, address2 string, citystatezip_id bigint",
    ),
    Table(
        "referrals",
        "referrals_id bigint, referral_type_id bigint, professional_title string, "
        "first_name string, middle_name string, last_name string, phone1 string, phone2 string, "
        "phone3 string, email string, web_site string, address_id bigint",
    ),
    Table(
        "patient_referrals_tie",
        "patient_referrals_tie_id bigint, patient_id bigint, referrals_id bigint",
    ),
    Table(
        "appointment",
        "appointment_id bigint, patient_id bigint, resource_id bigint, "
        "appointment_type_id bigint, start_at timestamp_ntz, end_at timestamp_ntz, notes string, "
        "appointmentstatus_id int, autoremind_status_id int, created_user_id bigint, "
        "updated_user_id bigint, created timestamp_ntz, last_updated timestamp_ntz",
    ),
    Table("attached_file", "attached_file_id bigint, file_name string, hash string"),
    Table(
        "person_ins_tie",
        "person_id bigint, insurance_id bigint, plan_id bigint",
        LINK_STACK,
    ),
    Table(
        "patient_allergy_tie",
        "patient_id bigint, allergy_description string",
        LINK_STACK,
    ),
    Table(
        "image_attachments",
        "attached_file_id bigint, patient_id bigint, dated_at timestamp_ntz",
        LINK_STACK,
    ),
    Table(
        "patient_photo",
        "attached_file_id bigint, patient_id bigint, dated_at timestamp_ntz",
        LINK_STACK,
    ),
    Table(
        "notes",
        "notes_id bigint, patient_id bigint, note_name string, dated_at timestamp_ntz",
        LINK_STACK,
    ),
    Table("notes_image_tie", "notes_id bigint, attached_file_id bigint", LINK_STACK),
    Table(
        "digirad",
        "digirad_id bigint, patient_id bigint, dated_at timestamp_ntz",
        LINK_STACK,
    ),
    Table(
        "digirad_image",
        "digirad_id bigint, final_attached_file_id bigint, original_attached_file_id bigint, "
        "dicom_attached_file_id bigint",
        LINK_STACK,
    ),
    Table(
        "citystatezip", "id bigint, city string, state string, zip string", LOOKUP_STACK
    ),
    Table("insurance", "id bigint, carrier string, address_id bigint", LOOKUP_STACK),
    Table(
        "ins_plan_type", "id bigint, plan_type string, description string", LOOKUP_STACK
    ),
    Table(
        "office",
        "id bigint, name string, phone string, fax string, address_id bigint",
        LOOKUP_STACK,
    ),
    Table("referral_type", "id bigint, a_description string", LOOKUP_STACK),
    Table(
        "appointment_type",
        "id bigint, appointment_desc string, flag_active int",
        LOOKUP_STACK,
    ),
    Table(
        "fee",
        "id bigint, short_description string, code string, unit_fee decimal(12,2), "
        "min_per_unit_0_4 int, archived int",
        LOOKUP_STACK,
    ),
)

SOURCE_TABLES = {table.name: table for table in _TABLES}
MAIN_TABLES = tuple(table.name for table in _TABLES if table.stack is None)

# Column names that differ in the live database, keyed by table and declared name.
DATABASE_COLUMN_NAMES = {
    "person": {"first_name": "first", "middle_name": "middle", "last_name": "last"},
    "referrals": {"first_name": "first", "middle_name": "middle", "last_name": "last"},
    "appointment": {"start_at": "start", "end_at": "end"},
    "image_attachments": {"dated_at": "date"},
    "patient_photo": {"dated_at": "date"},
    "notes": {"note_name": "name", "dated_at": "created"},
    "digirad": {"dated_at": "date"},
    **{
        table.name: {"id": f"{table.name}_id"}
        for table in _TABLES
        if table.stack == LOOKUP_STACK
    },
}

# Schema for exports that store the attachment directory as a table with one row per file.
FILE_STORE = Table(
    "file_store", "file_path string, file_bytes binary, modified_at timestamp_ntz"
)
