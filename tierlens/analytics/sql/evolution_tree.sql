WITH RECURSIVE nodes AS (
    SELECT chain_id, '1' AS node_path, 0::BIGINT AS depth, chain_json::JSON AS node, NULL::VARCHAR AS parent_path,
           NULL::VARCHAR AS parent_species, base_species
    FROM evolution_loads
    WHERE age = 1 AND chain_id IS NOT NULL AND chain_json LIKE '{%'
    UNION ALL
    SELECT chain_id, node_path || '.' || (child.key::BIGINT + 1), depth + 1, child.value, node_path,
           node ->> '/species/name', base_species
    FROM nodes, json_each(node, '$.evolves_to') child
    WHERE child.type = 'OBJECT' AND json_type(node, '$.evolves_to') = 'ARRAY'
)
SELECT chain_id, node_path, depth, node ->> '/species/name' AS species_name, parent_species, base_species,
       NOT EXISTS (SELECT 1 FROM nodes c WHERE c.chain_id = n.chain_id AND c.parent_path = n.node_path) AS is_final
FROM nodes n
