"""Routing rules that map request types to support teams."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Request types that have a dedicated team.
KNOWN_TYPES = ("technique", "facturation", "compte")


@dataclass(frozen=True)
class Routing:
    """Destinations by exact request type, with a fallback for unmatched and null types."""

    by_type: Mapping[str, str]
    catch_all: str

    def destination(self, type_column: str = "type_demande") -> Column:
        rules = [
            F.when(F.col(type_column) == request_type, destination)
            for request_type, destination in self.by_type.items()
        ]
        return F.coalesce(*rules, F.lit(self.catch_all))


# Team names used in file exports and reports.
FOUR_TEAMS = Routing(
    {
        "technique": "Equipe Technique",
        "facturation": "Equipe Facturation",
        "compte": "Equipe Compte",
    },
    catch_all="Equipe Generale",
)

# Team names used in the database table written by the streaming job.
THREE_TEAMS = Routing(
    {"technique": "Equipe Tech", "facturation": "Equipe Billing"},
    catch_all="Equipe Support",
)
