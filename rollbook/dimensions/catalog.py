"""Attribute definitions and member key expressions for the coded dimensions.

A coded dimension has one member for every combination of its attributes' options. A member's key is
a hash of its codes, so facts can compute it without a join, and adding options never changes
existing keys.
"""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from rollbook import domains
from rollbook.functions.text import clean_code
from rollbook.functions.unknowns import MISSING, or_unknown
from rollbook.operators.crosswalk import Domain
from rollbook.operators.frames import with_columns


class Attribute(NamedTuple):
    """An attribute's allowed values: MISSING, its ``fixed`` codes and its domain's option set."""

    domain: str | None
    fixed: tuple[str, ...] = ()


Dimensions = Mapping[str, Mapping[str, Attribute]]


def codes(domain: Domain | str, *fixed_codes: str) -> Attribute:
    """Define an attribute that allows a domain's standard codes, across all uses of the domain."""
    return Attribute(
        domain.upper() if isinstance(domain, str) else domain.name, fixed_codes
    )


FLAG = Attribute(None, ("Yes", "No"))
_RATING = codes("RefChildOutcomesSummaryRating", *"1234567")


def _make_flag_attributes(*names: str) -> dict[str, Attribute]:
    return dict.fromkeys(names, FLAG)


# Dimensions populated from source system codes, so each has a mapping view. The names passed to
# ``codes`` are crosswalk domains and match the crosswalk spelling, including typos.
MAPPED_DIMENSIONS: Dimensions = {
    "academic_term": {"term": codes(domains.TERM)},
    "child_outcome": {
        "social_rating": _RATING,
        "knowledge_rating": _RATING,
        "self_care_rating": _RATING,
        **_make_flag_attributes(
            "social_progress", "knowledge_progress", "self_care_progress"
        ),
    },
    "college_award": {
        "award_level": codes(domains.AWARD_LEVEL),
        "professional_credential": codes("RefProfessionalTechnicalCredentialType"),
    },
    "college_demographic": {"sex": codes(domains.SEX)},
    "college_exit": {"exit_type": codes(domains.COLLEGE_EXIT_TYPE)},
    "college_profile": {
        "level": codes("RefLevelOfInstitutution"),
        "control": codes("RefControlOfInstitution"),
        "basic_classification": codes("RefCarnegieBasicClassification"),
        "prevalent_level": codes("RefMostPrevalentLevelOfInstitution"),
        "calendar_system": codes("RefPerdominantCalendarSystem"),
        "virtual": FLAG,
    },
    "course_status": {"course_level": codes(domains.COURSE_LEVEL)},
    "demographic": {"sex": codes(domains.SEX)},
    "diploma": {"diploma_type": codes(domains.DIPLOMA_TYPE)},
    "disability_status": {
        **_make_flag_attributes("disability", "section504"),
        "condition": codes("RefDisabilityConditionType"),
        "determined_by": codes("RefDisabilityDeterminationSourceType"),
    },
    "disability_type": {"disability_type": codes(domains.DISABILITY_TYPE)},
    "discipline_status": {
        "action_taken": codes(domains.ACTION_TAKEN),
        "removal_method": codes(domains.REMOVAL_METHOD),
        "interim_removal": codes(domains.INTERIM_REMOVAL),
        "interim_reason": codes(domains.INTERIM_REASON),
        "services_after_removal": FLAG,
    },
    "economic_status": {
        **_make_flag_attributes("economic", "direct_certification"),
        "food_eligibility": codes(domains.FOOD_ELIGIBILITY),
    },
    "english_learner_status": _make_flag_attributes(
        "english_learner", "perkins_english_learner"
    ),
    "enrollment_status": {
        "enrollment_state": codes("RefEnrollmentStatus"),
        "entry_type": codes(domains.ENTRY_TYPE),
        "exit_type": codes(domains.EXIT_TYPE),
        "college_enrollment": codes(domains.COLLEGE_EXIT_TYPE),
        "outcome": codes("RefEdFactsAcademicOrCareerAndTechnicalOutcomeType"),
        "outcome_after_exit": codes(
            "RefEdFactsAcademicOrCareerAndTechnicalOutcomeExitType"
        ),
    },
    "firearm": {"firearm_type": codes(domains.FIREARM_TYPE)},
    "firearm_discipline": {
        "method": codes("RefDisciplineMethodFirearms"),
        "special_ed_method": codes("RefIdeaDisciplineMethodFirearm"),
    },
    "foster_status": _make_flag_attributes("foster"),
    "grade_level": {"grade_level": codes(domains.ENTRY_GRADE)},
    "homeless_status": {
        **_make_flag_attributes(
            "homeless", "homeless_served", "homeless_unaccompanied"
        ),
        "homeless_residence": codes(domains.HOMELESS_RESIDENCE),
    },
    "idea_status": {
        "idea": FLAG,
        "exit_reason": codes(domains.SPECIAL_ED_EXIT_REASON),
        "environment": codes(domains.ENVIRONMENT),
        "early_childhood_environment": codes("RefIDEAEducationalEnvironmentEC"),
    },
    "immigrant_status": _make_flag_attributes("immigrant", "immigrant_program"),
    "individual_plan": {
        "plan_type": codes("RefIndividualizedProgramType"),
        "support_service": codes("RefStudentSupportServiceType"),
        "consent_to_evaluation": FLAG,
    },
    "language": {"native_language": codes(domains.LANGUAGE)},
    "migrant_status": {
        **_make_flag_attributes(
            "migrant", "prioritized", "services_continued", "consolidated_funds"
        ),
        "migrant_enrollment_type": codes("RefMepEnrollmentType"),
        "continuation_reason": codes("RefContinuationOfServices"),
        "migrant_service": codes("RefMepServiceType"),
    },
    "military_status": {
        "military_connected": codes("RefMilitaryConnectedStudentIndicator"),
        "active_duty": codes("RefMilitaryActiveStudentIndicator"),
        "branch": codes("RefMilitaryBranch"),
        "veteran": codes("RefMilitaryVeteranStudentIndicator"),
    },
    "neglected_status": {"neglected_program_type": codes(domains.NEGLECTED_PROGRAM)},
    "organization_status": {
        "rural_funding": codes("RefReapAlternativeFundingStatus"),
        "gun_free_reporting": codes("RefGunFreeSchoolsActReportingStatus"),
        "graduation_rate_indicator": codes("RefHighSchoolGraduationRateIndicator"),
        "homeless_subgrant": FLAG,
    },
    "program": {"program_type": codes(domains.PROGRAM_TYPE)},
    "race": {
        "race": codes(
            domains.RACE, domains.HISPANIC, domains.SEVERAL_RACES, domains.UNKNOWN_RACE
        )
    },
    "school_status": {
        "magnet": codes("RefMagnetSpecialProgram"),
        "lunch_program": codes("RefNSLPStatus"),
        "virtual": codes("RefVirtualSchoolStatus"),
        "improvement": codes("RefSchoolImprovementStatus"),
        "dangerous": codes("RefSchoolDangerousStatus"),
        "english_progress": codes(
            "RefProgressAchievingEnglishLanguageProficiencyIndicatorStatus"
        ),
        "poverty": codes("RefStatePovertyDesignation"),
        "shared_time": FLAG,
    },
    "school_support": {
        "comprehensive": codes("RefComprehensiveSupportAndImprovementStatus"),
        "targeted": codes("RefTargetedSupportAndImprovementStatus"),
        "additional_targeted": codes(
            "RefAdditionalTargetedSupportAndImprovementStatus"
        ),
    },
    "staff_category": {
        "classification": codes(domains.STAFF_CLASSIFICATION),
        "special_ed_category": codes(domains.SPECIAL_ED_STAFF_CATEGORY),
        "title_i_category": codes(domains.TITLE_I_STAFF_CATEGORY),
    },
    "staff_status": {
        "credential_type": codes(domains.CREDENTIAL_TYPE),
        "highly_qualified": FLAG,
        "age_group_taught": codes("RefSpecialEducationAgeGroupTaught"),
        "inexperienced": codes("RefEdFactsTeacherInexperiencedStatus"),
        "out_of_field": codes("RefOutOfFieldStatus"),
        "aide_qualification": codes("RefParaprofessionalQualification"),
        "special_ed_qualification": codes(
            "RefSpecialEducationTeacherQualificationStatus"
        ),
        "certification": codes("RefEdFactsCertificationStatus"),
    },
    "subgroup": {"subgroup": codes("RefSubgroup")},
    "technical_education": {
        **_make_flag_attributes(
            "participant", "concentrator", "displaced_homemaker", "single_parent"
        ),
        "nontraditional_completion": FLAG,
        "nontraditional_gender": codes("RefCteNonTraditionalGenderStatus"),
        "graduation_rate_inclusion": codes("RefCteGraduationRateInclusion"),
    },
    "title_i_status": {
        "title_i_program_type": codes(domains.TITLE_I_PROGRAM),
        "title_i_instruction": codes("RefTitleIInstructionServices"),
        "title_i_school": codes("RefTitleISchoolStatus"),
        "title_i_support": codes("RefK12LeaTitleISupportService"),
    },
    "title_iii_status": {
        **_make_flag_attributes("immigrant_program", "language_instruction"),
        "title_iii_program_type": codes(domains.TITLE_III_PROGRAM),
        "proficiency": codes(domains.PROFICIENCY),
        "accountability_progress": codes("RefTitleIIIAccountability"),
    },
}

# Dimensions populated directly with standard codes.
STANDARD_DIMENSIONS: Dimensions = {
    "adult_demographic": {
        **_make_flag_attributes(
            "economic",
            "homeless",
            "english_learner",
            "migrant",
            "homeless_unaccompanied",
        ),
        "military_connected": codes("RefMilitaryConnectedStudentIndicator"),
        "homeless_residence": codes(domains.HOMELESS_RESIDENCE),
        "sex": codes(domains.SEX),
    },
    "adult_program": {
        "instruction": codes("RefAeInstructionalProgramType"),
        "special_program": codes("RefAeSpecialProgramType"),
        **_make_flag_attributes("career_services", "training_services"),
    },
    "adult_student_status": {
        "level_at_intake": codes("RefAeFunctioningLevelAtIntake"),
        "level_at_posttest": codes("RefAeFunctioningLevelAtPosttest"),
        "college_transition": codes("RefAePostsecondaryTransitionAction"),
        **_make_flag_attributes("employed_while_enrolled", "employed_after_exit"),
        **_make_flag_attributes(
            "credential_then_college", "credential_then_employed", "college_credential"
        ),
    },
    "any_program": {"program_type": codes(domains.PROGRAM_TYPE)},
    "assessment_accommodation": {
        "category": codes("RefAssessmentAccommodationCategory"),
        "accommodation": codes("RefAccommodationType"),
    },
    "assessment_registration": {
        "participation": codes("RefAssessmentParticipationIndicator"),
        "completion": codes("RefAssessmentRegistrationCompletionStatus"),
        "reason_not_completed": codes("RefAssessmentReasonNotCompleting"),
        "reason_not_tested": codes("RefAssessmentReasonNotTested"),
        **_make_flag_attributes(
            "full_year_in_state", "full_year_in_district", "full_year_in_school"
        ),
    },
    "assessment_result": {"score_metric": codes("RefScoreMetricType")},
    "assessment_session": {
        "circumstance": codes("RefAssessmentSessionSpecialCircumstanceType")
    },
    "attendance": {"absenteeism": codes("RefAbsenteeism")},
    "building_space": {"design_type": codes("RefBuildingSpaceDesignType")},
    "early_outcome": {"rating": _RATING},
    "incident_status": {"interim_reason": codes(domains.INTERIM_REASON)},
    "school_responsibility": {
        **_make_flag_attributes(
            "accountability", "attendance", "funding", "graduation"
        ),
        **_make_flag_attributes("individual_plan", "plan_services", "transportation"),
    },
}

CODED_DIMENSIONS: Dimensions = {**MAPPED_DIMENSIONS, **STANDARD_DIMENSIONS}


def member_key(values: Iterable[str | None]) -> str:
    """Return SQL for the key of the member with these attribute values, treating None as MISSING.

    The key is -1 if all values are MISSING, and positive otherwise.
    """
    hashes = [
        _hash_attribute(str(position), value)
        for position, value in enumerate(values)
        if value
    ]
    return _to_positive_key(" ^ ".join(hashes) or "0L")


def member_key_from_array(array_expr: str) -> str:
    """Return the equivalent of ``member_key`` for attribute values stored in an array."""
    hashes = f"transform({array_expr}, (listed, place) -> {_hash_attribute('place', 'listed')})"
    return _to_positive_key(f"aggregate({hashes}, 0L, (mixed, share) -> mixed ^ share)")


def with_member_keys(facts: DataFrame, *dimensions: str) -> DataFrame:
    """Add each ``<dimension>_key`` from its attribute columns, treating absent ones as MISSING."""
    fact_columns = set(facts.columns)
    keys = {
        f"{dimension}_key": member_key(
            name if name in fact_columns else None
            for name in CODED_DIMENSIONS[dimension]
        )
        for dimension in dimensions
    }
    return with_columns(facts, **keys)


def _hash_attribute(position: str, value: str) -> str:
    """Return SQL for one attribute's hash. MISSING yields 0, so it can be omitted from the XOR."""
    return f"(xxhash64({position}, {clean_code(value)}) ^ xxhash64({position}, '{MISSING}'))"


def _to_positive_key(combined_hash: str) -> str:
    return or_unknown(f"nullif(shiftrightunsigned({combined_hash}, 1), 0)")
