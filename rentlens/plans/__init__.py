"""The queries, grouped by subject. Each function takes DataFrames and returns a lazy DataFrame.

* ``reports``        - the eight catalog reports over the ten catalog tables
* ``rental_reports`` - the same questions answered from the rental and payment feeds
* ``catalog``        - films, cast, stock, title search and duplicate names
* ``rentals``        - rental volumes, loans, overdue copies, utilization, samples
* ``revenue``        - money per store, month, category, city, actor, film and renter
* ``customers``      - lifetime value, lapses, cohorts, RFM scores and visits
* ``network``        - co-star graph (pairs, components, distances, PageRank), films rented together
* ``approx``         - sketch-based estimates and exact medians
* ``ml``             - k-means segments, late-return and churn models, ALS recommendations, demand forecast
* ``quality``        - blank rows, duplicates, current state, validation, referential integrity
* ``suite``          - loading all tables once, snapshots, and the report suite
* ``primitives``     - one query per basic DataFrame operation the reports are built from
* ``common``         - derived relations shared by many queries (current rentals, unique payments, ...)
"""
