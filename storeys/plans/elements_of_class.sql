-- uses: takeoff_spec_clean, volume_calcs
SELECT DISTINCT pv.calc_id, pv.model_version_element_id
FROM param_values pv
JOIN params p ON p.param_id = pv.param_id AND p.family = 'recognition' AND p.title = 'Имя СК'
WHERE pv.calc_id IN (SELECT calc_id FROM volume_calcs)
  AND trim(pv.value) IN (SELECT element_class FROM takeoff_spec_clean)
