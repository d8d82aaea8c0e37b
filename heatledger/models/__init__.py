"""Models trained on telemetry data. Unlike operators, these trigger Spark jobs when called."""
