WITH roles AS (
    SELECT userid,
           list_filter(json_extract_string(TRY_CAST(profileusertypes AS JSON), '$[*].type'),
               lambda t: t <> '') AS types,
           list_filter(json_extract_string(TRY_CAST(profileusertypes AS JSON), '$[*].subType'),
               lambda t: t <> '') AS subs
    FROM user_account
)
SELECT userid,
       coalesce(array_to_string(list_filter(types, lambda t, i: list_position(types, t) = i), ','), '') AS usertype,
       coalesce(array_to_string(list_filter(subs, lambda t, i: list_position(subs, t) = i), ','), '') AS usersubtype
FROM roles
