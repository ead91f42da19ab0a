SELECT * FROM ${staged_documents} QUALIFY count(*) OVER (PARTITION BY id) = 1
