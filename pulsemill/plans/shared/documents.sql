-- Each message with the names and values of its members, last first; null unless it is an object.
SELECT
    * EXCLUDE (document),
    document IS NOT NULL AS is_object,
    list_reverse(json_keys(document)) AS names,
    list_reverse(json_extract(document, '$.*')) AS members
FROM (
    SELECT
        * EXCLUDE (text),
        CASE WHEN json_valid(text) THEN if(json_type(text) = 'OBJECT', text, NULL) END AS document
    FROM (SELECT *, try(decode(payload)) AS text FROM {{messages}})
)
