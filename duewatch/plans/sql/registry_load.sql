-- The registry with its missing-value markers turned into nulls.
WITH sheet AS (
    SELECT *, ['', 'nan', 'NaN', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'None'] AS markers FROM partner_registry
)
SELECT
    registry_pos,
    if(list_contains(markers, owner_name), NULL, owner_name) AS owner_name,
    partner_id,
    if(list_contains(markers, partner_name), NULL, partner_name) AS partner_name,
    if(list_contains(markers, registry_tax_id), NULL, registry_tax_id) AS registry_tax_id,
    if(list_contains(markers, base_code), NULL, base_code) AS base_code,
    if(list_contains(markers, source_key), NULL, source_key) AS source_key,
    if(list_contains(markers, is_complete), NULL, is_complete) AS is_complete,
    if(list_contains(markers, email_partner), NULL, email_partner) AS email_partner,
    if(list_contains(markers, email_internal), NULL, email_internal) AS email_internal,
    if(list_contains(markers, email_extra), NULL, email_extra) AS email_extra
FROM sheet
