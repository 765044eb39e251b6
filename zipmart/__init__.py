"""zipmart: a Spark warehouse that compares residential solar markets by ZIP code.

The package reads six raw public-data sources (a ZIP directory, an installation
survey, a utility-to-ZIP lookup, a utility sales report, census estimates and
rooftop solar potential), cleans and validates their ZIP keys, reduces each to
one row per ZIP, merges them into a star schema behind data-quality checks and
answers ranking questions such as which cities have the most rooftops suited to
solar panels.

Layout:

* ``functions``  -- column expressions (ZIP normalisation, missing-value markers, casts)
* ``sources``    -- readers: Parquet tables, Latin-1 CSV bound by header, workbooks, snapshots
* ``sinks``      -- CSV staging and catalog star tables
* ``operators``  -- reusable DataFrame operators (key filters, modes, dense IDs, profiles, checks)
* ``plans``      -- the warehouse jobs composed from them (dimensions, fact, analytics, refreshes)
* ``streaming``  -- Structured Streaming jobs over arriving survey files
* ``jobs``       -- one function per named job taking ``(spark, source_dir)``
"""

__version__ = "0.1.0"
