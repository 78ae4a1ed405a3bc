-- The latest update of each edited mapping id.
WITH latest AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS r
    FROM mapping_edits WHERE id IS NOT NULL
)
SELECT l.id, CASE WHEN m.id IS NULL THEN 'unknown' ELSE 'updated' END AS outcome,
       m.registrar_id,
       CASE WHEN m.id IS NOT NULL THEN l.registrar_name END AS registrar_name,
       CASE WHEN m.id IS NOT NULL THEN l.account_id END AS account_id,
       CASE WHEN m.id IS NOT NULL THEN l.account_name END AS account_name,
       CASE WHEN m.id IS NOT NULL THEN coalesce(l.is_active, false) END AS is_active,
       CASE WHEN m.id IS NOT NULL THEN l.submitted_at END AS updated_at
FROM latest l LEFT JOIN registrar_mappings m ON m.id = l.id
WHERE l.r = 1
