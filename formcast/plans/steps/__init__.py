"""Individual steps of the weekly pipeline, for debugging unexpected forecasts.

Each job returns one intermediate result and reads only the columns it needs. The steps use the
same operators as the full jobs, so their results match what those jobs compute.
"""
