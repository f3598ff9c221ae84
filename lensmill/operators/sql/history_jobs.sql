-- The valid jobs of the master data.
SELECT * FROM master_rows WHERE is_valid
