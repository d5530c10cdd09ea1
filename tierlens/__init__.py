"""A PySpark warehouse for the monthly usage statistics of a team battle game.

An *entity* is a playable creature, a *tier* is a game format such as ``gen9ou``, and a *snapshot* is the usage
document for one tier and month. The *catalog* describes entities, moves, types, abilities and evolution chains.
"""

from tierlens.plans.warehouse import Warehouse
from tierlens.sources.store import TableStore

__all__ = ["TableStore", "Warehouse"]
