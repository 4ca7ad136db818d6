"""ledgerline: sales reporting and warehouse maintenance as Spark DataFrame jobs.

Subpackages:

* ``sources``   - declared table schemas and the table catalog
* ``functions`` - column expressions (exact money, dates, paths, text matching)
* ``operators`` - reusable DataFrame operators (key checks, islands, sequential
  stock admission, seat allocation, dimension merges, sketches)
* ``plans``     - the jobs themselves, one function per report or maintenance run
* ``streaming`` - the same maintenance runs fed by Structured Streaming
"""

__version__ = "0.1.0"
