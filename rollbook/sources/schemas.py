"""Staging table schemas with column types and descriptions. The first column is the row id."""

from typing import NamedTuple


class Field(NamedTuple):
    """A column's data type and description."""

    data_type: str
    description: str


STATUSES = {
    "economic": "economically disadvantaged",
    "english_learner": "an English learner",
    "homeless": "homeless",
    "migrant": "a migrant",
    "foster": "in foster care",
    "section504": "covered by a Section 504 plan",
    "immigrant": "an immigrant",
}


def _string_field(description: str) -> Field:
    return Field("string", description)


def _code_field(subject: str) -> Field:
    return _string_field(f"The source system's code for {subject}.")


def _date(description: str) -> Field:
    return Field("date", description)


def _boolean_field(description: str) -> Field:
    return Field("boolean", description)


def _array_field(struct_fields: str, description: str) -> Field:
    return Field(f"array<struct<{struct_fields}>>", description)


def _build_status_fields() -> dict[str, Field]:
    fields = {}
    for status, label in STATUSES.items():
        fields[status] = _boolean_field(f"Whether the pupil is {label}.")
        fields[f"{status}_start"] = _date(
            f"The first day on which the pupil is {label}."
        )
        fields[f"{status}_end"] = _date(f"The last day on which the pupil is {label}.")
    return fields


_ROW_ID_FIELD = Field("bigint", "The id that the row was given on arrival.")
_STUDENT_FIELDS = {"student_id": _string_field("The state's id of the student.")}
_ORG_FIELDS = {
    "lea_id": _string_field("The id of the accountable district."),
    "school_id": _string_field("The id of the school."),
}
_PERSON_FIELDS = {
    "first_name": _string_field("The person's first name."),
    "middle_name": _string_field("The person's middle name or initial."),
    "last_name": _string_field("The person's surname."),
    "birthdate": _date("The day on which the person was born."),
}
_DEMOGRAPHIC_FIELDS = {
    "sex": _code_field("the student's sex"),
    "hispanic": _boolean_field(
        "Whether the student is of Hispanic or Latino ethnicity."
    ),
}
_INSTITUTION_FIELDS = {"institution_id": _string_field("The id of the college.")}
_TERM_FIELDS = {
    "term": _code_field("the academic term"),
    "entry_date": _date("The first day of the term."),
    "exit_date": _date("The last day of the term; null while it is open."),
}
_YEAR_FIELDS = {
    "school_year": Field("smallint", "The school year, named for the year it ends in.")
}
_COLLECTION_FIELDS = {
    "collection_name": _string_field("The delivery that brought the row.")
}
_RECORD_START_FIELDS = {
    "record_start": Field("timestamp_ntz", "When the row's values took effect.")
}
_RECORD_PERIOD_FIELDS = {
    **_RECORD_START_FIELDS,
    "record_end": Field(
        "timestamp_ntz", "When the row's values lapsed; null while they apply."
    ),
}
_RUN_DATETIME_FIELDS = {
    "run_datetime": Field("timestamp_ntz", "When the source system sent the row.")
}

STAGING_TABLES: dict[str, dict[str, Field]] = {
    "code_crosswalk": {
        "crosswalk_id": _ROW_ID_FIELD,
        **_YEAR_FIELDS,
        "table_name": _string_field("The domain of codes that the row belongs to."),
        "table_filter": _string_field(
            "The use within the domain, where it has several."
        ),
        "input_code": _string_field(
            "The source system's code; null if it sends the standard code."
        ),
        "output_code": _string_field(
            "The standard code that the source code stands for."
        ),
    },
    "org_directory": {
        "org_row_id": _ROW_ID_FIELD,
        "org_kind": _string_field(
            "The kind of organization, such as sea, lea or school."
        ),
        "org_id": _string_field("The organization's id within its kind."),
        "org_name": _string_field("The organization's name."),
        "parent_id": _string_field("The id of the organization one level up."),
        "prior_id": _string_field("The id that a school had before."),
        "authorizer_id": _string_field("The id of a charter school's authorizer."),
        "org_type": _code_field("the type of organization"),
        "operational_status": _code_field(
            "whether the organization is open, closed or changing"
        ),
        "charter_status": _code_field(
            "a charter district's standing for federal programs"
        ),
        "state_code": _code_field("the organization's state"),
        "officer_id": _string_field("The id of the state agency's chief officer."),
        "officer_name": _string_field("The name of the state agency's chief officer."),
        "is_charter": _boolean_field(
            "Whether the organization operates under a charter."
        ),
        "reported_federally": _boolean_field(
            "Whether the organization appears in federal reports."
        ),
        "addresses": _array_field(
            "address_type string, street string, city string, state_code string, "
            "postal_code string, start_date date, end_date date",
            "The organization's addresses, each with its type and period.",
        ),
        "phones": _array_field(
            "phone string, is_primary boolean", "The organization's phone numbers."
        ),
        "grades_offered": Field(
            "array<string>", "The codes of the grades that a school offers."
        ),
        "funding": _array_field(
            "program_code string, allocation decimal(12,2), parental_funds decimal(12,2)",
            "The federal funds that the organization receives, by program.",
        ),
        **_YEAR_FIELDS,
        **_COLLECTION_FIELDS,
        **_RECORD_PERIOD_FIELDS,
        **_RUN_DATETIME_FIELDS,
    },
    "k12_enrollment": {
        "enrollment_id": _ROW_ID_FIELD,
        **_STUDENT_FIELDS,
        **_ORG_FIELDS,
        "lea_attendance_id": _string_field(
            "The id of the district that the pupil attends."
        ),
        "lea_funding_id": _string_field(
            "The id of the district that is funded for the pupil."
        ),
        "lea_graduation_id": _string_field(
            "The id of the district that awards the diploma."
        ),
        "lea_iep_id": _string_field(
            "The id of the district in charge of the special education plan."
        ),
        "lea_resident_id": _string_field(
            "The id of the district in which the pupil lives."
        ),
        **_PERSON_FIELDS,
        **_DEMOGRAPHIC_FIELDS,
        "grade_level": _code_field("the pupil's grade"),
        "entry_date": _date("The pupil's first day at the school."),
        "exit_date": _date("The pupil's last day at the school; null while enrolled."),
        "entry_type": _code_field("how the pupil came to the school"),
        "exit_type": _code_field("why the pupil left the school"),
        "diploma_type": _code_field("the diploma that the pupil earned"),
        "cohort_graduation_year": _string_field(
            "The year in which the pupil's cohort graduates."
        ),
        "projected_graduation": _string_field(
            "The expected month of graduation, as YYYY-MM."
        ),
        "fte": Field(
            "decimal(5,2)", "The share of a full-time place that the pupil takes."
        ),
        "school_days": Field(
            "decimal(9,2)", "The number of school days during the stay."
        ),
        "days_absent": Field(
            "decimal(9,2)", "The number of days that the pupil missed."
        ),
        **_YEAR_FIELDS,
        **_COLLECTION_FIELDS,
        **_RECORD_PERIOD_FIELDS,
        **_RUN_DATETIME_FIELDS,
    },
    "k12_person_race": {
        "race_row_id": _ROW_ID_FIELD,
        **_STUDENT_FIELDS,
        **_ORG_FIELDS,
        "race_type": _code_field("one race reported for the pupil"),
        **_YEAR_FIELDS,
        **_COLLECTION_FIELDS,
        **_RECORD_START_FIELDS,
    },
    "person_status": {
        "status_id": _ROW_ID_FIELD,
        **_STUDENT_FIELDS,
        **_ORG_FIELDS,
        **_build_status_fields(),
        "food_eligibility": _code_field(
            "the pupil's claim to free or reduced-price meals"
        ),
        "direct_certification": _boolean_field(
            "Whether meals were granted without an application."
        ),
        "native_language": _code_field("the pupil's first language"),
        "homeless_residence": _code_field("where a homeless pupil spends the night"),
        "homeless_unaccompanied": _boolean_field(
            "Whether a homeless pupil lives without a guardian."
        ),
        "addresses": _array_field(
            "street string, apartment string, city string, postal_code string, "
            "start_date date, end_date date",
            "The pupil's addresses, each with its period.",
        ),
        **_COLLECTION_FIELDS,
        **_RECORD_START_FIELDS,
    },
    "program_participation": {
        "participation_id": _ROW_ID_FIELD,
        **_STUDENT_FIELDS,
        **_ORG_FIELDS,
        "program_kind": _string_field(
            "One of special_ed, title_i, title_iii, n_or_d and general."
        ),
        "program_type": _code_field("the program within its kind"),
        "begin_date": _date("The pupil's first day in the program."),
        "end_date": _date(
            "The pupil's last day in the program; null while taking part."
        ),
        "proficiency": _code_field("the pupil's proficiency in English"),
        "idea_indicator": _boolean_field(
            "Whether the pupil has a disability under federal law."
        ),
        "environment": _code_field("the setting of special education"),
        "exit_reason": _code_field("why the pupil left special education"),
        "special_ed_fte": Field(
            "decimal(5,2)", "The share of full time in special education."
        ),
        "iep_date": _date("The day of the individual education plan."),
        "baseline_rating": Field(
            "int", "The early childhood outcome rating on entry, 1 to 7."
        ),
        "exit_rating": Field(
            "int", "The early childhood outcome rating on exit, 1 to 7."
        ),
        "disabilities": _array_field(
            "disability_type string, is_primary boolean, start_date date, end_date date",
            "The pupil's disabilities, each with its period.",
        ),
        **_YEAR_FIELDS,
        **_COLLECTION_FIELDS,
    },
    "discipline": {
        "discipline_id": _ROW_ID_FIELD,
        **_STUDENT_FIELDS,
        **_ORG_FIELDS,
        "incident_id": _string_field(
            "The id of the incident, which may lead to several actions."
        ),
        "incident_date": _date("The day of the incident."),
        "incident_time": _string_field("The time of the incident, as HH:MM:SS."),
        "action_taken": _code_field("the disciplinary action"),
        "action_start": _date("The first day of the action."),
        "action_end": _date("The last day of the action."),
        "duration": _string_field("The length of the action in days, as text."),
        "removal_method": _code_field("how a pupil with a disability was removed"),
        "interim_removal": _code_field("who ordered a removal to an interim setting"),
        "interim_reason": _code_field(
            "why the pupil was removed to an interim setting"
        ),
        "services_after_removal": _boolean_field(
            "Whether teaching went on after the removal."
        ),
        "firearm_type": _code_field("the firearm involved"),
        "number_secluded": Field("int", "How often the pupil was secluded."),
        "number_restrained": Field("int", "How often the pupil was restrained."),
        **_YEAR_FIELDS,
        **_COLLECTION_FIELDS,
        **_RUN_DATETIME_FIELDS,
    },
    "course_section": {
        "course_row_id": _ROW_ID_FIELD,
        **_STUDENT_FIELDS,
        **_ORG_FIELDS,
        "course_code": _string_field(
            "The course's five digits, of which the first two are the subject."
        ),
        "course_level": _code_field("how demanding the course is"),
        "entry_date": _date("The pupil's first day in the course."),
        "exit_date": _date("The pupil's last day in the course; null while seated."),
        **_YEAR_FIELDS,
        **_COLLECTION_FIELDS,
        **_RUN_DATETIME_FIELDS,
    },
    "staff_assignment": {
        "assignment_id": _ROW_ID_FIELD,
        "staff_id": _string_field("The state's id of the staff member."),
        **_ORG_FIELDS,
        **_PERSON_FIELDS,
        "position_title": _string_field("The title of the post."),
        "classification": _code_field("the kind of work"),
        "special_ed_category": _code_field("the special education service provided"),
        "title_i_category": _code_field("the role in a Title I program"),
        "credential_type": _code_field("the teaching credential held"),
        "highly_qualified": _boolean_field(
            "Whether the teacher counts as highly qualified."
        ),
        "credential_issued": _date("The day on which the credential was issued."),
        "credential_expires": _date("The day on which the credential expires."),
        "assignment_start": _date("The first day in the post."),
        "assignment_end": _date("The last day in the post; null while it is held."),
        "fte": Field("decimal(5,4)", "The share of a full-time post."),
        **_YEAR_FIELDS,
        **_COLLECTION_FIELDS,
        **_RECORD_PERIOD_FIELDS,
    },
    "ps_enrollment": {
        "ps_enrollment_id": _ROW_ID_FIELD,
        **_STUDENT_FIELDS,
        **_INSTITUTION_FIELDS,
        **_PERSON_FIELDS,
        **_DEMOGRAPHIC_FIELDS,
        "race_types": Field(
            "array<string>", "The codes of the races reported for the student."
        ),
        **_TERM_FIELDS,
        "exit_type": _code_field("how the term ended"),
        **_YEAR_FIELDS,
        **_COLLECTION_FIELDS,
        **_RECORD_PERIOD_FIELDS,
    },
    "ps_academic_record": {
        "record_id": _ROW_ID_FIELD,
        "record_kind": _string_field("Either term, for a term's result, or award."),
        **_STUDENT_FIELDS,
        **_INSTITUTION_FIELDS,
        **_TERM_FIELDS,
        "credits": Field("decimal(10,2)", "The credits earned in the term."),
        "gpa": Field("decimal(5,4)", "The grade point average of the term."),
        "award_date": _date("The day on which the award was conferred."),
        "award_level": _code_field("the level of the award"),
        "award_title": _string_field("The title of the award."),
        **_YEAR_FIELDS,
        **_COLLECTION_FIELDS,
    },
    "migration_extract": {
        "line_id": _ROW_ID_FIELD,
        "source_table": _string_field(
            "The table of the older warehouse that the line comes from."
        ),
        "file_name": _string_field("The CSV file that holds the line."),
        "line_no": Field("int", "The line's number in its file; line 1 is the header."),
        "raw_line": _string_field("The line exactly as it was exported."),
    },
}


def get_schema_ddl(table: str) -> str:
    """Return a staging table's schema as a DDL string for Spark readers."""
    return ", ".join(
        f"{name} {field.data_type}" for name, field in STAGING_TABLES[table].items()
    )


def row_id(table: str) -> str:
    """Return the name of a staging table's row id column."""
    return next(iter(STAGING_TABLES[table]))


def get_tables_with_column(column: str) -> list[str]:
    """Return the names of the staging tables that contain ``column``."""
    return [name for name, fields in STAGING_TABLES.items() if column in fields]
