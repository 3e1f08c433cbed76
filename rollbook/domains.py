"""Crosswalk domains for coded staging columns."""

from rollbook.operators.crosswalk import Domain

# Organizations
ADDRESS_TYPE = Domain("RefOrganizationLocationType")
STATE = Domain("RefState")
CHARTER_STATUS = Domain("RefCharterLeaStatus")
ORGANIZATION_TYPE = {
    "lea": Domain("RefLeaType"),
    "school": Domain("RefSchoolType"),
    "authorizer": Domain("RefCharterSchoolAuthorizerType"),
    "manager": Domain("RefCharterSchoolManagementOrganizationType"),
    "network": Domain("RefOrganizationType", "001156"),
}
OPERATIONAL_STATUS = {
    "lea": Domain("RefOperationalStatus", "000174"),
    "school": Domain("RefOperationalStatus", "000533"),
    "ps_institution": Domain("RefOperationalStatus", "001418"),
}

# Enrollments
ENTRY_GRADE = Domain("RefGradeLevel", "000100")
OFFERED_GRADE = Domain("RefGradeLevel", "000131")
EXIT_GRADE = Domain("RefGradeLevel", "001210")
SEX = Domain("RefSex")
RACE = Domain("RefRace")
ENTRY_TYPE = Domain("RefEntryType")
EXIT_TYPE = Domain("RefExitOrWithdrawalType")
DIPLOMA_TYPE = Domain("RefHighSchoolDiplomaType")
COURSE_LEVEL = Domain("RefCourseLevelCharacteristic")

# Statuses and programs
FOOD_ELIGIBILITY = Domain("RefFoodServiceEligibility")
LANGUAGE = Domain("RefLanguage")
LANGUAGE_639_3 = Domain("RefIso6393Language")
HOMELESS_RESIDENCE = Domain("RefHomelessNighttimeResidence")
PROGRAM_TYPE = Domain("RefProgramType")
TITLE_I_PROGRAM = Domain("RefTitleIProgramType")
TITLE_III_PROGRAM = Domain("RefTitleIIILanguageInstructionProgramType")
NEGLECTED_PROGRAM = Domain("RefNeglectedProgramType")
PROFICIENCY = Domain("RefProficiencyStatus")
ENVIRONMENT = Domain("RefIdeaEnvironment")
SPECIAL_ED_EXIT_REASON = Domain("RefSpecialEducationExitReason")
DISABILITY_TYPE = Domain("RefIDEADisabilityType")

# Discipline
ACTION_TAKEN = Domain("RefDisciplinaryActionTaken")
REMOVAL_METHOD = Domain("RefDisciplineMethodOfCwd")
INTERIM_REMOVAL = Domain("RefIdeaInterimRemoval")
INTERIM_REASON = Domain("RefIdeaInterimRemovalReason")
FIREARM_TYPE = Domain("RefFirearmType")

# Staff
STAFF_CLASSIFICATION = Domain("RefK12StaffClassification")
SPECIAL_ED_STAFF_CATEGORY = Domain("RefSpecialEducationStaffCategory")
TITLE_I_STAFF_CATEGORY = Domain("RefTitleIProgramStaffCategory")
CREDENTIAL_TYPE = Domain("RefTeachingCredentialType")

# Colleges
TERM = Domain("RefAcademicTermDesignator")
COLLEGE_EXIT_TYPE = Domain("RefPSExitOrWithdrawalType")
AWARD_LEVEL = Domain("RefPescAwardLevelType")

# Standard codes that jobs assign or match on.
HISPANIC = "HispanicorLatinoEthnicity"
SEVERAL_RACES = "TwoorMoreRaces"
UNKNOWN_RACE = "RaceAndEthnicityUnknown"
DROPOUT = "Dropout"
REMOVALS = ("OutOfSchoolSuspension", "Expulsion")
