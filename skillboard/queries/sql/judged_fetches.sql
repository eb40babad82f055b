-- Every fetch, and whether it is usable.
SELECT *,
    regexp_replace(html, '(?s)<!--.*?(-->|$)', '', 'g') AS markup,
    coalesce(http_status = 200 AND regexp_matches(markup,
        '(?is)<table[^>]*\sclass\s*=\s*["'']ipsTable ipsTable_responsive ipsTable_zebra["'']'
        || '.*</table\s*>'), false) AS usable
FROM board_pages
