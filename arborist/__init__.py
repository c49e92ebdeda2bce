"""arborist: import, query and prune concept hierarchies with Spark.

The library keeps a browsable catalog tree in step with a clinical vocabulary
(concepts, typed relationships and an ancestor closure) and answers questions
about coded condition facts under that hierarchy.  Every operator takes and
returns DataFrames; inputs are never changed in place, and jobs that change
tables write new versions of them.

Sub-packages:

* ``sources``   -- declared schemas, table reads and versioned table writes.
* ``functions`` -- column expressions: labels, external keys, allow-lists.
* ``operators`` -- graph walks, the import, the delete, catalog and fact reports.
* ``streaming`` -- Structured Streaming jobs over arriving condition facts.
* ``plans``     -- ready-to-run jobs of ``(spark, location)`` with their parameters.
"""

from arborist.errors import HierarchyError

__all__ = ["HierarchyError"]
