"""tabprice: Spark jobs that clean used-car listings, tune an elastic-net price model and price requests.

Sub-packages:

* ``functions`` - column expressions (lenient number and date parsing, make-name normalisation).
* ``operators`` - DataFrame -> DataFrame building blocks (de-duplication, statistics, fills, fences, validation).
* ``sources``   - readers and writers (Parquet tables, CSV exports, request decoding, model folders).
* ``plans``     - end-to-end jobs built from the operators (cleaning, features, training, scoring, audits).
* ``streaming`` - Structured Streaming jobs over the request feed.
"""

__version__ = "0.1.0"
