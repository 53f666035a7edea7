SELECT DISTINCT * FROM journal_lake
