-- uses: stocked_demands
-- Each demand once for every facility, with that facility's stock.
SELECT *
FROM stocked_demands
UNPIVOT (stock FOR facility IN (brooklyn AS 'Brooklyn', indy AS 'Indy', reno AS 'Reno'))
