-- Parameters whose title matches 'Своб' ignoring case, with use counts over distinct rows.
WITH hits AS (SELECT param_id, family, title FROM params WHERE regexp_matches(title, 'Своб', 'i')),
rows_ AS (SELECT DISTINCT value_id, calc_id, model_version_element_id, param_id FROM param_values)
SELECT h.param_id, h.family, h.title, count(r.value_id) AS uses,
       count(DISTINCT (r.calc_id, r.model_version_element_id)) FILTER (WHERE r.value_id IS NOT NULL) AS elements
FROM hits h LEFT JOIN rows_ r ON r.param_id = h.param_id
GROUP BY h.param_id, h.family, h.title
