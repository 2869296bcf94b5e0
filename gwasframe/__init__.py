"""gwasframe: Spark DataFrame operators for GWAS summary statistics.

The library reads per-variant association tables for several traits and
populations, cleans and joins them, measures how effect sizes differ between
ancestries, ranks the strongest associations and builds the tables behind
Manhattan, Q-Q and heatmap charts.  Every operator takes and returns a
DataFrame (or a Column), so Catalyst plans the whole job; only the functions
in ``gwasframe.plans`` and ``gwasframe.streaming`` read inputs or write
outputs.
"""

__version__ = "0.1.0"
