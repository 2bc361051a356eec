-- uses: takeoff_spec_clean, volume_elements, floor_totals
WITH n AS (
  SELECT element_class, measure, morphotype, floor_type, avg(total) AS norm
  FROM floor_totals GROUP BY element_class, measure, morphotype, floor_type
)
SELECT t.element_class, t.measure, t.construction_object_id, t.object_name, t.stage, t.morphotype, t.section,
       t.floor, t.floor_type, t.total, n.norm,
       CASE WHEN n.norm = 0 THEN NULL ELSE abs((t.total - n.norm) / n.norm) * 100 END AS deviation_pct
FROM floor_totals t JOIN n ON n.element_class = t.element_class AND n.measure = t.measure
 AND n.morphotype = t.morphotype AND n.floor_type = t.floor_type
