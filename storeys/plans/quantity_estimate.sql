-- uses: takeoff_spec_clean, volume_elements, floor_totals, floor_norms
-- Each building's floors priced with the norm of their morphotype and floor type.
WITH floors AS (
  SELECT s.construction_object_id, coalesce(s.section_type, 'Не заполнено') AS morphotype,
         coalesce(f.floor_type, 'Не заполнено') AS floor_type
  FROM object_floors f JOIN object_sections s USING (construction_object_section_id)
)
SELECT f.construction_object_id, p.element_class, p.measure, coalesce(sum(n.norm), 0) AS estimate,
       count(*) AS floors, count(*) FILTER (WHERE n.norm IS NULL) AS floors_without_norm
FROM floors f CROSS JOIN (SELECT DISTINCT element_class, measure FROM floor_norms) p
LEFT JOIN floor_norms n ON n.element_class = p.element_class AND n.measure = p.measure
 AND n.morphotype = f.morphotype AND n.floor_type = f.floor_type
GROUP BY f.construction_object_id, p.element_class, p.measure
