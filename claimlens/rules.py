"""Rule tables compiled into configuration.

Feature patterns and survey code lists are small, fixed tables. They are read
once and turned into literal Spark expressions, so the per-row work stays inside
the JVM and no rule table is joined to the fact. They hold hand-written rules,
a few for each feature and answer, and do not grow with the data. Where a feature
has several patterns of one scope, any of them counts.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCOPE_PRODUCT = "product"
SCOPE_EXACT = "exact"
SCOPE_BROAD = "broad"


@dataclass(frozen=True)
class Feature:
    name: str
    pos: int
    product: str | None = None
    exact: str | None = None
    broad: tuple[str, ...] = ()

    @property
    def flag(self) -> str:
        return f"has_{self.name}"

    @property
    def evidence(self) -> str:
        return f"has_{self.name}_evidence"


@dataclass(frozen=True)
class FeatureRules:
    """Features in `feature_pos` order with their product, exact and broad patterns."""

    features: tuple[Feature, ...]

    def with_product_rule(self) -> list[Feature]:
        return [f for f in self.features if f.product is not None]

    def with_broad_rules(self) -> list[Feature]:
        return [f for f in self.features if f.broad]

    def with_exact_rule(self) -> list[Feature]:
        return [f for f in self.features if f.exact is not None]

    def by_name(self, name: str) -> Feature:
        for f in self.features:
            if f.name == name:
                return f
        raise KeyError(name)


@dataclass(frozen=True)
class CodeLabels:
    """Survey answer text → number, per list (`age`, `household`, `usage`)."""

    lists: dict[str, dict[str, float]] = field(default_factory=dict)

    def get(self, name: str) -> dict[str, float]:
        return self.lists.get(name, {})


def _any_of(patterns: list[str]) -> str | None:
    """One pattern that matches where any of several does; None for none."""
    return "|".join(f"(?:{p})" for p in patterns) if len(patterns) > 1 else next(iter(patterns), None)


def load_feature_rules(rules: DataFrame) -> FeatureRules:
    """Compile a `feature_rules` table (rule_id, feature, feature_pos, scope, pattern)."""
    rows = rules.select("rule_id", "feature", "feature_pos", "scope", "pattern").collect()
    by_name: dict[str, dict] = {}
    for r in sorted(rows, key=lambda r: (r["feature_pos"], r["rule_id"])):
        entry = by_name.setdefault(
            r["feature"], {"pos": r["feature_pos"], SCOPE_PRODUCT: [], SCOPE_EXACT: [], SCOPE_BROAD: []}
        )
        if r["scope"] not in entry or r["scope"] == "pos":
            raise ValueError(f"rule {r['rule_id']} has the unknown scope {r['scope']!r}")
        entry[r["scope"]].append(r["pattern"])
    features = tuple(
        Feature(name, e["pos"], _any_of(e[SCOPE_PRODUCT]), _any_of(e[SCOPE_EXACT]), tuple(e[SCOPE_BROAD]))
        for name, e in sorted(by_name.items(), key=lambda kv: (kv[1]["pos"], kv[0]))
    )
    return FeatureRules(features)


def load_code_labels(labels: DataFrame) -> CodeLabels:
    """Compile a `code_labels` table (label_id, list, label, value)."""
    rows = labels.select("label_id", "list", "label", "value").collect()
    lists: dict[str, dict[str, float]] = {}
    for r in sorted(rows, key=lambda r: r["label_id"]):
        lists.setdefault(r["list"], {}).setdefault(r["label"], r["value"])
    return CodeLabels(lists)


def label_map(mapping: dict[str, float]):
    """A literal map column for whole-string, case-sensitive label lookup."""
    if not mapping:
        return F.create_map().cast("map<string,double>")
    parts = []
    for k, v in mapping.items():
        parts += [F.lit(k), F.lit(float(v))]
    return F.create_map(*parts)
