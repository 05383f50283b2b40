"""claimlens: compare what dishwasher product pages advertise with what reviewers report.

The package turns landed crawl output (sitemaps, product pages, review API
responses) into a product dimension and a review fact, then reports how
ratings and review wording differ between products that advertise a feature
and products that do not. Every step is a DataFrame transformation; the
vocabulary of features comes from a rule table, so the same code runs on any
catalog.
"""

from claimlens.rules import FeatureRules, CodeLabels, load_feature_rules, load_code_labels

__all__ = ["FeatureRules", "CodeLabels", "load_feature_rules", "load_code_labels"]
