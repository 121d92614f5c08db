"""tessera: Spark-native batch and streaming jobs for warehouse workloads.

The package is a set of ``DataFrame -> DataFrame`` functions (usable with
``df.transform``) plus job bindings that read a folder of Parquet tables:

* ``sources``   - declared-schema table reads, byte-block scans, generated keys
* ``functions`` - column expressions (labels, byte sizes, time codes, codecs, ciphers)
* ``operators`` - joins, ranking, consecutive indexing, prefix scans, graph rounds,
                  compression, encryption and fault-isolated per-row jobs
* ``streaming`` - Structured Streaming jobs with checkpoints and restarts
* ``plans``     - named jobs over a folder of tables, one function per query
"""

__version__ = "0.1.0"
