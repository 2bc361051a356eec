-- uses: premise_parts
SELECT construction_object_id, stage, model_version_element_id,
       replace(name, 'Автостоянка', 'Автостоянка (с учетом мм)') AS room,
       CASE WHEN section_no IS NOT NULL THEN 'Секция ' || CAST(section_no AS VARCHAR) END AS location,
       'Общественное' AS purpose, area, section_no, floor
FROM premise_parts WHERE kind = 'МОП'
