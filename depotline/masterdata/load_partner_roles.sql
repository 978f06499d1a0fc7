WITH listed AS (
    SELECT partner_id, r.role_type, coalesce(bool_or(r.is_active), false) AS is_active
    FROM (SELECT partner_id, unnest(partner_roles) AS r FROM partners)
    WHERE r.role_type IS NOT NULL GROUP BY ALL
), fed AS (
    SELECT DISTINCT partner_id, role_type FROM master_feed JOIN partners USING (partner_name)
    WHERE entity = 'ROLE' AND role_type IS NOT NULL
)
SELECT *, false AS is_new FROM listed
UNION ALL
SELECT *, true, true FROM fed ANTI JOIN listed USING (partner_id, role_type)
