"""Table schemas for the target system."""

from chartferry.schema.table import TargetTable

LOOKUP_STACK = "target_lookup"
RECORD_STACK = "target_record"

_AUDIT_USER_DDL = "created_user_id bigint, updated_user_id bigint"
_SOFT_DELETE_DDL = "deleted_user_id bigint, deleted_at timestamp_ntz"
_ADDRESS_DDL = (
    "address1 string, address2 string, town string, county string, postcode string"
)
_CATEGORY_DDL = f"is_default int, is_archive int, system_generated int, {_AUDIT_USER_DDL}, {_SOFT_DELETE_DDL}"
_DOCUMENT_DDL = (
    "patient_id bigint, description string, document_date date, src_attached_file_id bigint, "
    "src_hash string"
)
_DOCUMENT_STATE_DDL = (
    "doctor_id bigint, episode_id bigint, status int, notes string, mail_flag int, sms_flag int, "
    "fax_flag int, letter_flag int, patient_communication string, visible int, ngupload int, "
    f"email_sent_date timestamp_ntz, {_AUDIT_USER_DDL}, {_SOFT_DELETE_DDL}"
)


def _build_table(
    name: str, stack: str, read_ddl: str, write_only_ddl: str = ""
) -> TargetTable:
    ddl = f"id bigint, {read_ddl}, created_at timestamp_ntz, updated_at timestamp_ntz"
    return TargetTable(name, ddl, stack, write_only_ddl)


_TABLES = (
    _build_table("titles", LOOKUP_STACK, "name string", "order_by int"),
    _build_table(
        "insurance_companies",
        LOOKUP_STACK,
        "name string, address1 string, address2 string, town string, postcode string, "
        "src_insurer_id string",
        f"is_archive int, is_default int, {_AUDIT_USER_DDL}, deleted_user_id bigint",
    ),
    _build_table(
        "insurance_plans",
        LOOKUP_STACK,
        "name string, src_plan_id string",
        _AUDIT_USER_DDL,
    ),
    _build_table(
        "hospitals",
        LOOKUP_STACK,
        "name string, src_office_id bigint",
        f"type_id int, {_ADDRESS_DDL}, phone string, fax string, {_AUDIT_USER_DDL}",
    ),
    _build_table(
        "contact_types",
        LOOKUP_STACK,
        "name string, src_referral_type_id bigint",
        "order_by string",
    ),
    _build_table(
        "appointment_descriptions",
        LOOKUP_STACK,
        "name string, code string, src_description_id string",
        f"short_name string, is_default int, {_AUDIT_USER_DDL}",
    ),
    _build_table(
        "procedures",
        LOOKUP_STACK,
        "name string, code string, rate decimal(12,2), minutes int, "
        "appointment_description_id bigint, src_procedure_id string",
        f"short_name string, is_archive int, {_AUDIT_USER_DDL}",
    ),
    _build_table(
        "appointment_description_procedures",
        LOOKUP_STACK,
        "appointment_description_id bigint, procedure_id bigint, minutes int",
        f"doctor_id bigint, {_AUDIT_USER_DDL}",
    ),
    _build_table("letter_categories", LOOKUP_STACK, "name string", _CATEGORY_DDL),
    _build_table("scan_categories", LOOKUP_STACK, "name string", _CATEGORY_DDL),
    _build_table(
        "contacts",
        RECORD_STACK,
        "contact_type_id bigint, src_referral_id bigint",
        f"title_id bigint, first_name string, sur_name string, display_name string, {_ADDRESS_DDL}, "
        "work_phone string, home_phone string, mobile string, email string, website string, "
        f"is_archive int, {_AUDIT_USER_DDL}",
    ),
    _build_table(
        "patients",
        RECORD_STACK,
        "first_name string, surname string, dob date, mobile string, emails string, "
        "primary_insurance_company_id bigint, src_patient_id bigint, src_person_id bigint",
        "title_id bigint, display_name string, display_first_sur_name string, gender int, "
        "rip int, deceased_date date, address1 string, address2 string, address4 string, "
        "county string, postcode string, home_phone string, work_phone string, "
        "primary_insurance_plan_id bigint, allergies string, notes string, doctor_id bigint, "
        f"shared_doctor int, patient_type_id bigint, {_AUDIT_USER_DDL}, deleted_user_id bigint, "
        "src_insurance_id bigint",
    ),
    _build_table(
        "medical_histories",
        RECORD_STACK,
        "patient_id bigint, src_id bigint",
        _AUDIT_USER_DDL,
    ),
    _build_table(
        "personal_histories",
        RECORD_STACK,
        "patient_id bigint, src_id bigint",
        _AUDIT_USER_DDL,
    ),
    _build_table(
        "episodes", RECORD_STACK, "patient_id bigint, src_id bigint", _AUDIT_USER_DDL
    ),
    _build_table(
        "patient_contact_details",
        RECORD_STACK,
        "patient_id bigint, contact_id bigint, contact_type_id bigint, is_primary int, "
        "src_patient_contact_id bigint",
    ),
    _build_table(
        "appointments",
        RECORD_STACK,
        "src_appointment_id string, patient_id bigint, appointment_description_id bigint, "
        "appointment_date date, start_time timestamp_ntz, end_time timestamp_ntz, "
        "appointment_notes string, appointment_status_id int, reminders int",
        f"doctor_id bigint, service_location_id bigint, {_AUDIT_USER_DDL}",
    ),
    _build_table(
        "surgeries",
        RECORD_STACK,
        "src_surgery_id string, patient_id bigint, admission_date date, surgery_date string, "
        "start_time timestamp_ntz, end_time timestamp_ntz, surgery_notes string, "
        "surgery_status_id int",
        f"admission_time timestamp_ntz, doctor_id bigint, service_hospital_id bigint, {_AUDIT_USER_DDL}",
    ),
    _build_table(
        "letters",
        RECORD_STACK,
        _DOCUMENT_DDL,
        "letter_category_id bigint, template_id bigint, extension string, type string, "
        "is_word_close int, new int, verified int, printed int, removed int, completed int, "
        "from_where string, external_id bigint, phyalert string, active int, "
        "workflow_state_id bigint, clinic_workflow_id bigint, available_editor_id bigint, "
        "add_from_letter int, temp_status int, contact_type_id bigint, contact_id bigint, "
        "dictate_it_key string, followup int, dictate_it_followup int, from_dictate_it int, "
        "skip_printtray int, verified_date timestamp_ntz, emailed int, finalize int, "
        f"{_DOCUMENT_STATE_DDL}",
    ),
    _build_table(
        "scan_documents",
        RECORD_STACK,
        _DOCUMENT_DDL,
        "scan_category_id bigint, file_extension string, file_path string, is_imported int, "
        f"{_DOCUMENT_STATE_DDL}",
    ),
)

TARGET_TABLES = {table.name: table for table in _TABLES}
RECORD_TABLES = tuple(table.name for table in _TABLES if table.stack == RECORD_STACK)

# Every patient needs one row in each of these tables before the target can open their chart.
PATIENT_CHILD_TABLES = ("medical_histories", "personal_histories", "episodes")
PATIENT_DEPENDENT_TABLES = tuple(
    table.name for table in _TABLES if "patient_id" in table.columns
)

# The table referenced by each foreign key column, regardless of which table contains the column.
FOREIGN_KEYS = {
    "patient_id": "patients",
    "contact_id": "contacts",
    "contact_type_id": "contact_types",
    "appointment_description_id": "appointment_descriptions",
}
