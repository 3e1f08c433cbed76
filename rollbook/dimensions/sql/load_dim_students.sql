SELECT * EXCLUDE (person) FROM student_versions
