-- Each sheet's date text, parsed match day and year.
SELECT id, date AS date_text, coalesce(
      CASE WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}') THEN try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') END,
      CASE WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S') END,
      CASE WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '\d{2}/\d{2}/\d{4}') THEN try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%d/%m/%Y') END,
      CASE WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '\d{2}-\d{2}-\d{4}') THEN try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%d-%m-%Y') END,
      CASE WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '\d{2}/\d{2}/\d{2}') THEN try_strptime('20' || right(regexp_replace(date, '^\s+|\s+$', '', 'g'), 2) || '-' || substr(regexp_replace(date, '^\s+|\s+$', '', 'g'), 4, 2) || '-' || left(regexp_replace(date, '^\s+|\s+$', '', 'g'), 2), '%Y-%m-%d') END,
      CASE WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '\d{2}/\d{2}/\d{4}') THEN try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%m/%d/%Y') END
    )::DATE AS match_date, year(coalesce(
      CASE WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}') THEN try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') END,
      CASE WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S') END,
      CASE WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '\d{2}/\d{2}/\d{4}') THEN try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%d/%m/%Y') END,
      CASE WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '\d{2}-\d{2}-\d{4}') THEN try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%d-%m-%Y') END,
      CASE WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '\d{2}/\d{2}/\d{2}') THEN try_strptime('20' || right(regexp_replace(date, '^\s+|\s+$', '', 'g'), 2) || '-' || substr(regexp_replace(date, '^\s+|\s+$', '', 'g'), 4, 2) || '-' || left(regexp_replace(date, '^\s+|\s+$', '', 'g'), 2), '%Y-%m-%d') END,
      CASE WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '\d{2}/\d{2}/\d{4}') THEN try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%m/%d/%Y') END
    )::DATE)::INTEGER AS year FROM fixtures
