"""The type effectiveness matrix as literals for use in column expressions.

Each battle type is assigned one bit, so a set of types is an integer bitmask. A team's members can then be combined
with a bitwise OR aggregate, which avoids joining teams to the full matrix.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlens.operators.columns import constant
from tierlens.plans.intermediate import NEUTRAL_MULTIPLIER
from tierlens.plans.marts import TYPE_COLUMNS

SUPER_EFFECTIVE = 2.0

# Minimum multiplier for a defending type to be included in each coverage bitmask column.
COVERAGE_THRESHOLDS = {
    "hits_hard": SUPER_EFFECTIVE,
    "hits_fully": NEUTRAL_MULTIPLIER,
    "hits_at_all": 0.5,
}

# The lowest bit represents all types missing from the matrix, which are neutral against everything.
UNKNOWN_TYPE_MASK = 1
MAX_TYPES = 62


class TypeChart:
    """Driver-side ``type_matchups`` matrix, bounded in size by the id cutoff. Duplicate pairs use the maximum value."""

    def __init__(self, matchups: DataFrame) -> None:
        rows = (
            matchups.groupBy("attacking_type", "defending_type")
            .max("effectiveness")
            .take(MAX_TYPES**2 + 1)
        )
        if len(rows) > MAX_TYPES**2:
            raise ValueError(
                f"Type coverage supports at most {MAX_TYPES} battle types."
            )
        self._multipliers = {
            (attacker, defender): multiplier for attacker, defender, multiplier in rows
        }
        names = sorted(
            {defender for _, defender, _ in rows}, key=lambda name: (name is None, name)
        )
        self._bits = {
            name: 1 << position for position, name in enumerate(names, start=1)
        }
        self.names = [name for name in names if name is not None]

    def __len__(self) -> int:
        return len(self._bits)

    def defenders(self) -> Column:
        """Return an array of each battle type's ``name`` and ``bit``, sorted by name."""
        entries = [{"name": name, "bit": bit} for name, bit in self._bits.items()]
        return constant(entries, "array<struct<name: string, bit: bigint>>")

    def place(self, type_column: str) -> Column:
        """Return the 1-based index in ``names`` of the type in ``type_column``, or 0 if it is null or unknown."""
        position = F.array_position(
            constant(self.names, "array<string>"), F.col(type_column)
        )
        return F.coalesce(position, F.lit(0)).cast("int")

    def matrix(self) -> Column:
        """Return the multipliers as a nested array, indexed by the attacker's ``place`` and then the defender's."""
        return constant(
            [self._against(name) for name in (None, *self.names)],
            "array<array<double>>",
        )

    def with_reach(self, entities: DataFrame) -> DataFrame:
        """Add an ``own_types`` bitmask and one attack coverage bitmask per entry in ``COVERAGE_THRESHOLDS``."""
        own_types = self._of_both_types(
            {name: self._bits[name] for name in self.names}, UNKNOWN_TYPE_MASK
        )
        coverage_masks = {
            column: self._of_both_types(
                {name: self._hit_by(name, min_multiplier) for name in self.names}, 0
            )
            for column, min_multiplier in COVERAGE_THRESHOLDS.items()
        }
        return entities.withColumns({"own_types": own_types, **coverage_masks})

    def attacked(self, entities: DataFrame) -> DataFrame:
        """Explode each entity by ``attacking_type``, adding that type's ``bit`` and ``multiplier`` against the entity.

        An additional row with a null ``attacking_type`` represents unknown types.
        """
        attackers = [
            {
                "attacking_type": name,
                "bit": UNKNOWN_TYPE_MASK if name is None else self._bits[name],
                "against": self._against(name),
            }
            for name in (None, *self.names)
        ]
        schema = (
            "array<struct<attacking_type: string, bit: bigint, against: array<double>>>"
        )
        return (
            entities.withColumn("places", F.array(*map(self.place, TYPE_COLUMNS)))
            .select("*", F.inline(constant(attackers, schema)))
            .withColumn("multiplier", F.expr("against[places[0]] * against[places[1]]"))
            .drop("places", "against")
        )

    def _against(self, attacker: str | None) -> list[float]:
        return [
            NEUTRAL_MULTIPLIER,
            *(
                (
                    NEUTRAL_MULTIPLIER
                    if attacker is None
                    else self._multipliers[attacker, name]
                )
                for name in self.names
            ),
        ]

    def _hit_by(self, attacker: str, min_multiplier: float) -> int:
        return sum(
            bit
            for defender, bit in self._bits.items()
            if self._multipliers[attacker, defender] >= min_multiplier
        )

    @staticmethod
    def _of_both_types(masks_by_type: dict[str, int], unknown_mask: int) -> Column:
        mask_lookup = constant(masks_by_type, "map<string, bigint>")
        first_mask, second_mask = (
            F.coalesce(
                F.try_element_at(mask_lookup, column),
                F.expr(f"nvl2({column}, {unknown_mask}, 0)"),
            )
            for column in TYPE_COLUMNS
        )
        return first_mask.bitwiseOR(second_mask)
