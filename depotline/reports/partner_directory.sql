WITH roles AS (
    SELECT partner_id, string_agg(DISTINCT r.role_type, ' | ' ORDER BY r.role_type) AS active_roles
    FROM (SELECT partner_id, unnest(partner_roles) AS r FROM partners)
    WHERE r.is_active GROUP BY partner_id
), entries AS (
    SELECT partner_id, unnest(addresses) AS a, generate_subscripts(addresses, 1) AS address_no
    FROM partners
)
SELECT p.partner_id, coalesce(e.address_no, 0) AS address_no, p.partner_name, p.tax_number,
       p.email, active_roles, a.address_type, a.is_primary, a.line1, a.postal_code,
       d.name AS district, t.name AS town, c.name AS city
FROM partners p
LEFT JOIN roles ON roles.partner_id = p.partner_id
LEFT JOIN entries e ON e.partner_id = p.partner_id
LEFT JOIN lookups d ON d.code = a.district_code AND d.kind = 'DISTRICT'
LEFT JOIN lookups t ON t.lookup_id = d.parent_id AND t.kind = 'TOWN'
LEFT JOIN lookups c ON c.lookup_id = t.parent_id AND c.kind = 'CITY'
