"""Registry of the build jobs, queries and streams that can be run by name."""

from rollbook.analytics import dropout_risk, estimates, identities, lineage
from rollbook.bridges import courses as course_bridges
from rollbook.bridges import enrollments as enrollment_bridges
from rollbook.bridges import grades
from rollbook.counts import (
    english_learners,
    graduates,
    homeless,
    membership,
    special_education,
    subgroups,
)
from rollbook.dimensions import (
    generated,
    linked_people,
    mapping_views,
    organizations,
    people,
)
from rollbook.dimensions.code_ids import resolve_reference_ids
from rollbook.dimensions.rollover import ROLLOVER
from rollbook.dimensions.staged_values import STAGED_VALUES
from rollbook.facts import (
    colleges,
    courses,
    discipline,
    enrollments,
    programs,
    races,
    staff,
)
from rollbook.facts.organizations import ORGANIZATION_COUNTS
from rollbook.migration import exports, loads
from rollbook.plans.refresh import refresh_warehouse
from rollbook.quality import fact_keys, overlaps, profiles, staging_checks, submissions
from rollbook.quality.validation import VALIDATION
from rollbook.reports import (
    demographics,
    federal,
    migrated,
    outcomes,
    schools,
    wellbeing,
)
from rollbook.reports.directory import REPORT_DIRECTORY
from rollbook.reports.district_roles import REPORT_ROLES
from rollbook.reports.membership import REPORT_MEMBERSHIP, district_membership
from rollbook.reports.pupil_counts import (
    FEDERAL_COUNT_REPORTS,
    build_federal_count_reports,
)
from rollbook.reports.refreshes import refresh_summaries
from rollbook.streaming.courses import COURSE_TOTALS, stream_course_totals
from rollbook.streaming.discipline import (
    DISTINCT_ACTIONS,
    WEEKLY_DISCIPLINE,
    stream_discipline_weekly,
)
from rollbook.streaming.enrollments import (
    CURRENT_ENROLLMENTS,
    stream_enrollment_upserts,
)

STUDENT_COUNTS = (
    membership.MEMBERSHIP,
    special_education.CHILD_COUNT,
    special_education.EXITS,
    homeless.HOMELESS,
    english_learners.OCTOBER_COUNT,
    english_learners.YEAR_COUNT,
    graduates.GRADUATES,
    subgroups.TITLE_I,
    subgroups.CHRONIC_ABSENCE,
    subgroups.DROPOUT,
    subgroups.GRADUATION_COHORT,
    subgroups.COLLEGE_GOING,
    subgroups.IMMIGRANT,
    subgroups.MIGRANT,
    subgroups.NEGLECTED,
)

# The minimal warehouse: students, organizations and enrollments.
CORE_JOBS = (
    organizations.AGENCIES,
    organizations.DISTRICTS,
    organizations.SCHOOLS,
    people.STUDENTS,
    enrollments.ENROLLMENTS,
    enrollment_bridges.RACE_BRIDGE,
    membership.MEMBERSHIP.job,
)

# All jobs that load from the regular staging tables.
NIGHTLY_JOBS = (
    generated.GENERATED_DIMENSIONS,
    STAGED_VALUES,
    mapping_views.MAPPING_VIEWS,
    organizations.AGENCIES,
    organizations.REGIONAL_UNITS,
    organizations.DISTRICTS,
    organizations.SCHOOLS,
    organizations.AUTHORIZERS,
    organizations.MANAGERS,
    organizations.NETWORKS,
    organizations.COLLEGES,
    people.STUDENTS,
    people.STAFF,
    people.OFFICERS,
    linked_people.LINKED_PEOPLE,
    enrollments.ENROLLMENTS,
    enrollments.ENROLLMENT_PROGRAMS,
    courses.COURSE_SECTIONS,
    programs.PROGRAMS,
    programs.SPECIAL_EDUCATION,
    discipline.DISCIPLINES,
    discipline.SECLUSIONS,
    staff.STAFF_COUNTS,
    ORGANIZATION_COUNTS,
    colleges.TERMS,
    colleges.RESULTS,
    colleges.AWARDS,
    *(count.job for count in STUDENT_COUNTS),
    enrollment_bridges.RACE_BRIDGE,
    enrollment_bridges.DISABILITY_BRIDGE,
    enrollment_bridges.ADDRESS_BRIDGE,
    course_bridges.COURSE_RACE_BRIDGE,
    grades.GRADE_BRIDGES,
    REPORT_MEMBERSHIP,
    federal.REPORT_CHILD_COUNT,
    federal.REPORT_REMOVALS,
    federal.REPORT_STAFF,
    *(report.job for report in FEDERAL_COUNT_REPORTS),
    REPORT_ROLES,
    REPORT_DIRECTORY,
    wellbeing.REPORT_NEEDS,
    wellbeing.REPORT_OUTCOMES,
    wellbeing.REPORT_SECLUSIONS,
    demographics.SUMMARIZE_DEMOGRAPHICS,
    estimates.SKETCH_COURSE_TAKERS,
    VALIDATION,
)

# On-demand jobs that run only when requested by name.
OCCASIONAL_JOBS = (
    ROLLOVER,
    loads.MIGRATE_SCHOOLS,
    loads.MIGRATE_STUDENTS,
    loads.MIGRATE_ENROLLMENTS,
    migrated.SUMMARIZE_ENROLLMENTS,
)

JOBS_BY_NAME = {
    "core": CORE_JOBS,
    "nightly": NIGHTLY_JOBS,
    **{job.name: (job,) for job in (*NIGHTLY_JOBS, *OCCASIONAL_JOBS)},
}

_QUERY_FUNCTIONS = (
    staging_checks.check_required_values,
    staging_checks.check_duplicate_keys,
    staging_checks.check_orphans,
    staging_checks.check_value_rules,
    staging_checks.audit_unmapped_codes,
    membership.audit_uncounted_enrollments,
    overlaps.audit_overlapping_enrollments,
    profiles.profile_tables,
    profiles.data_dictionary,
    mapping_views.economic_status_mapping_view,
    resolve_reference_ids,
    races.unduplicate_races,
    loads.quarantine_extract_lines,
    loads.reconcile_migration,
    exports.export_enrollments_delimited,
    refresh_warehouse,
    refresh_summaries,
    submissions.submit_enrollments,
    submissions.enforce_load_rules,
    fact_keys.check_warehouse_keys,
    build_federal_count_reports,
    district_membership,
    demographics.race_ethnicity_rollup,
    demographics.enrollment_age_bands,
    migrated.state_year_enrollment_totals,
    migrated.state_enrollment_totals,
    migrated.school_year_totals,
    schools.rank_schools_by_enrollment,
    schools.student_staff_ratios,
    outcomes.cohort_graduation_rates,
    outcomes.ps_attainment_report,
    lineage.school_lineage,
    identities.person_identity_clusters,
    estimates.approx_distinct_students,
    estimates.approx_absence_quantiles,
    dropout_risk.predict_dropout_risk,
)
_STREAM_FUNCTIONS = (
    stream_enrollment_upserts,
    stream_discipline_weekly,
    stream_course_totals,
)

STREAMED_TABLES = (
    CURRENT_ENROLLMENTS,
    DISTINCT_ACTIONS,
    WEEKLY_DISCIPLINE,
    COURSE_TOTALS,
)
QUERIES_BY_NAME = {query.__name__: query for query in _QUERY_FUNCTIONS}
STREAMS_BY_NAME = {stream.__name__: stream for stream in _STREAM_FUNCTIONS}
