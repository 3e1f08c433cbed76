SELECT enrollment_id, student_id, first_name, middle_name, last_name, birthdate, hispanic, fte, record_start
FROM k12_enrollment
