-- A stream over all raw rows ends with the batch result.
SELECT * FROM forename_rankings
