-- The type code list as one enumeration document per domain, stated independently in DuckDB SQL over views named like the tables.
SELECT domain, CAST(count(*) AS INTEGER) AS n_keys,
       '<?xml version="1.0" encoding="UTF-8"?><enums domain="' || replace(replace(replace(domain, '&', '&amp;'), '<', '&lt;'), '"', '&quot;') || '">'
       || string_agg('<enum key="' || replace(replace(replace(type_key, '&', '&amp;'), '<', '&lt;'), '"', '&quot;') || '"></enum>', '' ORDER BY ordinal) || '</enums>' AS xml
FROM counterparty_types GROUP BY domain
