-- needs: scoring_passes
SELECT * EXCLUDE (pass) FROM scoring_passes WHERE pass = 1
