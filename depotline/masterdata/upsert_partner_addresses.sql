WITH mentions AS (
    SELECT partner_id, a.address_type, a.line1, coalesce(a.postal_code, '') AS postal_code,
           a.is_primary, NULL AS feed_id
    FROM (SELECT partner_id, unnest(addresses) AS a FROM partners)
    WHERE a.address_type IS NOT NULL AND a.line1 IS NOT NULL
    UNION ALL
    SELECT partner_id, address_type, line1, coalesce(postal_code, ''), is_primary, feed_id
    FROM master_feed JOIN partners USING (partner_name)
    WHERE entity = 'ADDRESS' AND address_type IS NOT NULL AND trim(line1, ' ') <> ''
), links AS (
    SELECT partner_id, address_type, line1, postal_code,
           bool_or(is_primary) FILTER (feed_id IS NULL) AS was_primary,
           coalesce(max(feed_id) FILTER (is_primary), -1) AS claim,
           bool_and(feed_id IS NOT NULL) AS is_new
    FROM mentions GROUP BY ALL
)
SELECT partner_id, address_type, line1, postal_code,
       coalesce(claim = nullif(max(claim) OVER (PARTITION BY partner_id, address_type), -1),
                was_primary, false) AS is_primary,
       is_new
FROM links
