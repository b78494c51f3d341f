-- uses: nightly_marks
SELECT * FROM nightly_marks
