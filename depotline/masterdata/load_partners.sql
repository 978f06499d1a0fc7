WITH decided AS (
    SELECT feed_id,
           CASE WHEN coalesce(trim(partner_name, ' '), '') = '' THEN 'BLANK'
                WHEN partner_name IN (SELECT partner_name FROM partners) THEN 'EXISTS'
                WHEN feed_id > min(feed_id) OVER (PARTITION BY partner_name) THEN 'REPEAT'
                ELSE 'INSERTED' END AS outcome,
           partner_name, tax_number, email, phone
    FROM master_feed WHERE entity = 'PARTNER'
)
SELECT *, CASE WHEN outcome = 'INSERTED'
               THEN (SELECT coalesce(max(partner_id), 0) FROM partners)
                    + row_number() OVER (PARTITION BY outcome ORDER BY feed_id)
          END AS new_partner_id
FROM decided
