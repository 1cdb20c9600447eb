"""vaultframe: an auditable history store and star schema from changing extracts, on Spark."""

__version__ = "0.1.0"
