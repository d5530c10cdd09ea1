"""Evolution chains and usage by evolution family."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlens.functions.documents import text_at
from tierlens.functions.json_tokens import ROOT_PATH, tokenize_with_paths, steps
from tierlens.operators.columns import let
from tierlens.operators.joins import lookup
from tierlens.operators.ranking import first_per_key
from tierlens.plans.matching import join_pokemon_not_null
from tierlens.sources.tables import SNAPSHOT_KEY

_NODE_SCHEMA = "struct<species: variant, evolves_to: variant>"
_LEVELS_SCHEMA = f"array<array<struct<path: string, species: variant, parent: variant, children: array<{_NODE_SCHEMA}>>>>"


def evolution_tree(evolutions: DataFrame) -> DataFrame:
    """Flatten staged chains of any depth into one row per node, with its path, parent and base species.

    Each chain is traversed breadth-first within its own row, which avoids a shuffle and a separate pass per level.
    Chains nested too deeply for Spark's JSON parser fall back to token-based parsing.
    """
    fallback_nodes = let(tokenize_with_paths("chain_json"), _nodes_from_tokens)
    nodes = let(
        F.try_parse_json("chain_json"),
        lambda chain: F.when(chain.isNotNull(), _nodes_by_level(chain)).otherwise(
            fallback_nodes
        ),
    )
    return evolutions.select("chain_id", "base_species", F.inline(nodes)).select(
        "chain_id",
        F.col("path").alias("node_path"),
        F.regexp_count("path", F.lit(r"\.")).cast("long").alias("depth"),
        text_at("species", "$.name").alias("species_name"),
        text_at("parent", "$.name").alias("parent_species"),
        "base_species",
        "is_final",
    )


def family_usage(
    usage: DataFrame, dim_pokemon: DataFrame, tree: DataFrame
) -> DataFrame:
    """Aggregate usage by snapshot and evolution chain, across all stages and forms.

    A species in multiple chains is assigned to the lowest ``chain_id``.
    """
    species = tree.select("species_name", "chain_id", "base_species").dropna(
        subset="species_name"
    )
    entities = lookup(
        dim_pokemon,
        first_per_key(species, ["species_name"], ["chain_id"]),
        ["species_name"],
    )
    top_member = F.min(F.struct("rank", "pokemon_name"))
    return (
        join_pokemon_not_null(usage, entities, ["chain_id", "base_species"], "chain_id")
        .groupBy(*SNAPSHOT_KEY, "chain_id", "base_species")
        .agg(
            F.count("*").alias("members"),
            F.sum("usage_pct").alias("usage_total"),
            top_member["rank"].alias("best_rank"),
            top_member["pokemon_name"].alias("best_member"),
        )
    )


def _nodes_by_level(chain: Column) -> Column:
    """Collect a chain's nodes breadth-first.

    Every level below the root opens a JSON array, so the number of opening brackets bounds the iteration count.
    """
    root_level = F.array_compact(
        F.array(
            _parse_node(
                F.try_variant_get(chain, "$", _NODE_SCHEMA), F.lit("1"), F.lit(None)
            )
        )
    )
    iterations = F.array_repeat(F.lit(0), F.regexp_count("chain_json", F.lit(r"\[")))
    levels = F.aggregate(
        iterations,
        F.array(root_level).cast(_LEVELS_SCHEMA),
        lambda acc, _: _append_next_level(acc),
    )

    def build_node(node: Column) -> Column:
        has_children = F.exists(node["children"], lambda child: child.isNotNull())
        return _node_struct(node["path"], node["species"], node["parent"], has_children)

    return F.transform(F.flatten(levels), build_node)


def _nodes_from_tokens(tokens: Column) -> Column:
    """Extract nodes from JSON tokens. A node is an object whose path alternates between ``evolves_to`` and an index."""
    child_segment = f"{steps('evolves_to')}\n"

    def extract_values(path_suffix: str, value_pattern: str) -> Column:
        """Map each node's path to its value at ``path_suffix``, keeping only values that match ``value_pattern``."""
        path_pattern = rf"^{ROOT_PATH}(?:{child_segment}\d++)*+{path_suffix}\z"
        matches = F.filter(
            tokens,
            lambda token: token["value"].rlike(value_pattern)
            & token["path"].rlike(path_pattern),
        )
        raw_paths = F.transform(
            matches["path"],
            lambda path: F.ltrim(F.replace(path, F.lit(path_suffix)), F.lit("\n")),
        )
        dotted_paths = F.transform(
            raw_paths, lambda path: F.replace(path, F.lit(child_segment), F.lit("."))
        )
        return F.map_from_arrays(dotted_paths, matches["value"])

    def build_nodes(paths: Column, names: Column) -> Column:
        def get_species(path: Column) -> Column:
            return F.try_parse_json(
                F.concat(F.lit('{"name":'), names[path], F.lit("}"))
            )

        def build_node(path: Column, index: Column) -> Column:
            has_children = F.coalesce(
                F.get(paths, index + 1).startswith(F.concat(path, F.lit("."))),
                F.lit(False),
            )
            return _node_struct(
                path,
                get_species(path),
                get_species(F.regexp_replace(path, r"\.?\d+$", "")),
                has_children,
            )

        return F.transform(paths, build_node)

    paths = F.map_keys(extract_values("", r"^\{"))
    names = extract_values(steps("species", "name"), r"^[^\[\]{}]")
    return let(paths, lambda paths: let(names, lambda names: build_nodes(paths, names)))


def _node_struct(
    path: Column, species: Column, parent: Column, has_children: Column
) -> Column:
    fields = {
        "path": path,
        "species": species,
        "parent": parent,
        "is_final": ~has_children,
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _parse_node(node: Column, path: Column, parent: Column) -> Column:
    """Parse a node into a struct of its path, species, parent and children, or null if it is not a JSON object."""
    children = F.coalesce(
        F.try_variant_get(node["evolves_to"], "$", f"array<{_NODE_SCHEMA}>"), F.array()
    )
    parsed = F.struct(
        path.alias("path"),
        node["species"].alias("species"),
        parent.alias("parent"),
        children.alias("children"),
    )
    return F.when(node.isNotNull(), parsed)


def _append_next_level(levels: Column) -> Column:
    def parse_children(parent: Column) -> Column:
        def parse_child(child: Column, index: Column) -> Column:
            return _parse_node(
                child,
                F.concat_ws(".", parent["path"], (index + 1).cast("string")),
                parent["species"],
            )

        return F.transform(parent["children"], parse_child)

    last_level = F.element_at(levels, -1)
    next_level = F.array_compact(F.flatten(F.transform(last_level, parse_children)))
    return F.when(F.size(last_level) == 0, levels).otherwise(
        F.concat(levels, F.array(next_level))
    )
