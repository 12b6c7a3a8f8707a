-- Exact zone spellings whose canonical form (NFC, trimmed, lower case) is shared with another spelling.
WITH s AS (
  SELECT pickup_ntaname AS spelling, count(*) AS rows FROM trips
  WHERE pickup_ntaname IS NOT NULL AND pickup_ntaname <> '' GROUP BY pickup_ntaname
), c AS (
  SELECT lower(trim(nfc_normalize(spelling))) AS canonical, spelling, rows FROM s
)
SELECT canonical, spelling, rows FROM c
WHERE canonical IN (SELECT canonical FROM c GROUP BY canonical HAVING count(*) > 1)
