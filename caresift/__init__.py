"""caresift: screen clinic patient rosters for chronic-care (CCM) and
remote-monitoring (RPM) enrollment with Spark DataFrames.

Every step is a DataFrame transformation built from Spark's own functions, so
Catalyst fuses, prunes and pushes down the whole screening plan. Each clinic's
rules are a declarative profile (see ``caresift.plans.profiles``).
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
