SELECT * FROM ${match_outcome} WHERE won_by IS NULL
