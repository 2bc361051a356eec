-- uses: premise_parts, sellable, crm_clean, crm_lot_view
-- Full outer match of cleaned sales rows and the model lot view per scope, null keys equal.
WITH sc AS (SELECT DISTINCT construction_object_id, stage FROM premise_parts),
c AS (
  SELECT sc.stage, k.* FROM crm_clean k JOIN sc ON sc.construction_object_id = k.construction_object_id
)
SELECT coalesce(c.construction_object_id, b.construction_object_id) AS construction_object_id,
       coalesce(c.stage, b.stage) AS stage,
       CASE WHEN c.crm_id IS NOT NULL THEN c.kind ELSE b.kind END AS kind,
       CASE WHEN c.crm_id IS NOT NULL THEN c.section_no ELSE b.section_no END AS section_no,
       CASE WHEN c.crm_id IS NOT NULL THEN c.floor ELSE b.floor END AS floor,
       CASE WHEN c.crm_id IS NOT NULL THEN c.lot_index ELSE b.lot_index END AS lot_index,
       c.premise_no AS premise_no_crm, b.premise_no AS premise_no_bim,
       CAST(CAST(coalesce(c.total_area, 0) AS DOUBLE) AS DOUBLE) AS total_crm,
       CAST(CAST(coalesce(b.total_area, 0) AS DOUBLE) AS DOUBLE) AS total_bim,
       CAST(CAST(coalesce(c.total_area, 0) AS DOUBLE) - CAST(coalesce(b.total_area, 0) AS DOUBLE) AS DOUBLE) AS total_delta,
       CAST(CAST(coalesce(c.indoor_area, 0) AS DOUBLE) - CAST(coalesce(b.indoor_area, 0) AS DOUBLE) AS DOUBLE) AS indoor_delta,
       CAST(CAST(coalesce(c.balcony_area, 0) AS DOUBLE) - CAST(coalesce(b.balcony_area, 0) AS DOUBLE) AS DOUBLE) AS balcony_delta,
       CAST(CAST(coalesce(c.loggia_area, 0) AS DOUBLE) - CAST(coalesce(b.loggia_area, 0) AS DOUBLE) AS DOUBLE) AS loggia_delta,
       CAST(CAST(coalesce(c.terrace_area, 0) AS DOUBLE) - CAST(coalesce(b.terrace_area, 0) AS DOUBLE) AS DOUBLE) AS terrace_delta,
       c.crm_id IS NOT NULL AS on_crm, b.premise_no IS NOT NULL AS on_bim
FROM c FULL OUTER JOIN crm_lot_view b
  ON c.construction_object_id = b.construction_object_id AND c.stage = b.stage
 AND c.kind IS NOT DISTINCT FROM b.kind AND c.section_no IS NOT DISTINCT FROM b.section_no
 AND c.floor IS NOT DISTINCT FROM b.floor AND c.lot_index IS NOT DISTINCT FROM b.lot_index
