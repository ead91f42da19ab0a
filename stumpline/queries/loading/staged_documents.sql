SELECT id, unnest(json_transform(document, ${declared_shape}))
FROM (SELECT id, unnest(documents) AS document FROM ${readable_files})
