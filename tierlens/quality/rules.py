"""Data quality expectations for each model."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from tierlens.plans.marts import STAT_COLUMNS

# Accepted values for move damage classes and type effectiveness multipliers.
DAMAGE_CLASSES = ("physical", "special", "status")
EFFECTIVENESS = (0.0, 0.5, 1.0, 2.0)


@dataclass(frozen=True)
class Expectations:
    """Data quality checks for a single model.

    Attributes:
        model: The model name.
        keys: Columns that must each be unique and not null.
        not_null: Additional columns that must not be null.
        accepted_values: Allowed values for each column.
        relationships: Maps each foreign key column to the model and column it references.
    """

    model: str
    keys: Sequence[str] = ()
    not_null: Sequence[str] = ()
    accepted_values: Mapping[str, Sequence[str | float]] = field(default_factory=dict)
    relationships: Mapping[str, tuple[str, str]] = field(default_factory=dict)


_PROVENANCE_COLUMNS = ("ingested_at", "source_url")
_SNAPSHOT_DIMENSIONS = {
    "tier_key": ("dim_tiers", "tier_key"),
    "month_key": ("dim_months", "month_key"),
}

STAGING_EXPECTATIONS = (
    Expectations(
        "stage_pokemon",
        keys=["pokemon_id"],
        not_null=["pokemon_name", "species_name", *_PROVENANCE_COLUMNS],
    ),
    Expectations(
        "stage_moves",
        keys=["move_id"],
        not_null=["move_name", "move_type", "damage_class", *_PROVENANCE_COLUMNS],
        accepted_values={"damage_class": DAMAGE_CLASSES},
    ),
    Expectations(
        "stage_types", keys=["type_id", "type_name"], not_null=_PROVENANCE_COLUMNS
    ),
    Expectations(
        "stage_abilities",
        keys=["ability_id"],
        not_null=["ability_name", *_PROVENANCE_COLUMNS],
    ),
    Expectations(
        "stage_evolutions",
        keys=["chain_id"],
        not_null=["base_species", *_PROVENANCE_COLUMNS],
    ),
    Expectations(
        "stage_usage",
        keys=["usage_id"],
        not_null=[
            "pokemon_name",
            "tier",
            "month",
            "usage_pct",
            "rank",
            "raw_count",
            "ingested_at",
        ],
    ),
    Expectations(
        "stage_teammates",
        keys=["teammate_id"],
        not_null=[
            "pokemon_name",
            "teammate_name",
            "tier",
            "month",
            "usage_rate",
            "ingested_at",
        ],
    ),
    Expectations(
        "stage_movesets",
        keys=["moveset_file_id"],
        not_null=["tier", "month", "payload", *_PROVENANCE_COLUMNS],
    ),
    Expectations("stage_sets", not_null=["payload", *_PROVENANCE_COLUMNS]),
)

INTERMEDIATE_EXPECTATIONS = (
    Expectations("movepool", not_null=["pokemon_id", "pokemon_name", "move_name"]),
    Expectations(
        "type_matchups",
        not_null=["attacking_type", "defending_type", "effectiveness"],
        accepted_values={"effectiveness": EFFECTIVENESS},
    ),
    Expectations(
        "usage_trends", not_null=["usage_id", "pokemon_name", "tier", "month"]
    ),
    Expectations(
        "teammate_pairs",
        not_null=[
            "teammate_id",
            "pokemon_name",
            "teammate_name",
            "tier",
            "month",
            "co_occurrence_rate",
        ],
    ),
)

MART_EXPECTATIONS = (
    Expectations(
        "dim_pokemon",
        keys=["pokemon_key", "pokemon_id"],
        not_null=["pokemon_name", "type_1", *STAT_COLUMNS, "base_stat_total"],
    ),
    Expectations(
        "dim_moves",
        keys=["move_key", "move_id"],
        not_null=["move_name", "move_type", "damage_class"],
        accepted_values={"damage_class": DAMAGE_CLASSES},
    ),
    Expectations(
        "dim_abilities", keys=["ability_key", "ability_id"], not_null=["ability_name"]
    ),
    Expectations(
        "dim_tiers", keys=["tier_key", "tier_id"], not_null=["generation", "tier_name"]
    ),
    Expectations(
        "dim_months",
        keys=["month_key", "month_id"],
        not_null=["year", "month_number", "month_start_date"],
    ),
    Expectations(
        "fct_usage",
        keys=["usage_key"],
        not_null=["tier_key", "month_key", "pokemon_name", "usage_pct", "rank"],
        relationships=_SNAPSHOT_DIMENSIONS,
    ),
    Expectations(
        "fct_moveset",
        keys=["moveset_key"],
        not_null=[
            "tier_key",
            "month_key",
            "pokemon_name",
            "move_name",
            "move_usage_pct",
        ],
        relationships=_SNAPSHOT_DIMENSIONS,
    ),
)

ALL_EXPECTATIONS = (
    *STAGING_EXPECTATIONS,
    *INTERMEDIATE_EXPECTATIONS,
    *MART_EXPECTATIONS,
)
