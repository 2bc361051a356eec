-- uses: takeoff_spec_clean, volume_calcs, elements_of_class, element_values
WITH firsts AS (
  SELECT * FROM element_values
  QUALIFY row_number() OVER (PARTITION BY calc_id, model_version_element_id, title
                             ORDER BY family_rank, value_id, trim(value), value) = 1
), places AS (
  SELECT calc_id, model_version_element_id,
         max(trim(value)) FILTER (WHERE title = 'Секция') AS section,
         max(value) FILTER (WHERE title = 'Этаж') AS floor_label
  FROM (SELECT * FROM element_values WHERE family = 'location'
        QUALIFY row_number() OVER (PARTITION BY calc_id, model_version_element_id, title
                                   ORDER BY value_id, trim(value), value) = 1)
  GROUP BY calc_id, model_version_element_id
), wide AS (
  SELECT calc_id, model_version_element_id,
         map_from_entries(list((title, trim(value)))) AS attrs,
         max(trim(value)) FILTER (WHERE title = 'Имя СК') AS element_class
  FROM firsts GROUP BY calc_id, model_version_element_id
), located AS (
  SELECT c.construction_object_id, o.name AS object_name, c.stage, c.model_id, c.model_name, c.version_index,
         w.calc_id, w.model_version_element_id, w.element_class, p.section, p.floor_label,
         nullif(regexp_extract(p.floor_label, 'Этаж[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]-?[0-9]+'), '') AS floor, w.attrs
  FROM wide w JOIN volume_calcs c ON c.calc_id = w.calc_id
  LEFT JOIN places p ON p.calc_id = w.calc_id AND p.model_version_element_id = w.model_version_element_id
  LEFT JOIN construction_objects o ON o.construction_object_id = c.construction_object_id
)
SELECT l.construction_object_id, l.object_name, l.stage, l.model_id, l.model_name, l.version_index,
       l.calc_id, l.model_version_element_id, l.element_class, l.section, l.floor_label, l.floor,
       s.construction_object_section_id, s.section_type AS morphotype, s.is_parking AS section_is_parking,
       f.floor_type, f.is_parking AS floor_is_parking, l.attrs
FROM located l
LEFT JOIN object_sections s ON s.construction_object_id = l.construction_object_id AND s.title = l.section
LEFT JOIN object_floors f ON f.construction_object_section_id = s.construction_object_section_id AND f.title = l.floor
