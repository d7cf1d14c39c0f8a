-- Descriptions cut to 100,000 characters, tags deleted, white space runs collapsed.
SELECT guid, regexp_replace(regexp_replace(substring(description, 1, 100000), '<[^>]+>', '', 'g'), '[\t\n\x0b\x0c\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g') AS clean_description FROM rest_apps
