WITH places AS (
    SELECT c.name AS city, t.name AS town, d.name AS district, d.lookup_id, d.code
    FROM lookups d
    JOIN lookups t ON t.lookup_id = d.parent_id AND t.kind = 'TOWN'
    JOIN lookups c ON c.lookup_id = t.parent_id AND c.kind = 'CITY'
    WHERE d.kind = 'DISTRICT'
)
SELECT feed_id,
       CASE WHEN count(coalesce(city, town, district)) = 0 THEN 'NO_PLACE'
            WHEN count(lookup_id) = 1 THEN 'RESOLVED' WHEN count(lookup_id) > 1 THEN 'AMBIGUOUS'
            ELSE 'UNRESOLVED' END AS outcome,
       if(outcome = 'RESOLVED', min(lookup_id), NULL) AS district_id,
       if(outcome = 'RESOLVED', min(code), NULL) AS district_code
FROM master_feed LEFT JOIN places USING (city, town, district)
WHERE entity = 'ADDRESS'
GROUP BY feed_id
