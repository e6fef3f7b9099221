SELECT DISTINCT extract_name, lower(unnest(spellings)) AS spelling FROM $cell_spellings
