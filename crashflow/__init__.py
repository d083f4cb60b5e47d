"""crashflow: traffic-collision pipelines on Spark.

Extract recent collisions with their parties and victims, clean the
coordinates file, publish keyed JSON records, join collisions to their
coordinates in batch or as a stream, land the results in an archive and in
serving tables, and report vehicle makes and collision locations.
"""
