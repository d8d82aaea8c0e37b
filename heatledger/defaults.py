"""Default values that callers can override."""

# Regular expression for room sensors, matched against the full sensor id.
SENSOR_PATTERN = ".*:vent"

# Monthly weights of the annual baseline, January to December. The two profiles differ and the
# CO2 weights sum to 0.998; published figures depend on these exact values.
MONTH_WEIGHTS = {
    "energy": (
        0.16,
        0.12,
        0.115,
        0.09,
        0.075,
        0.04,
        0.04,
        0.04,
        0.04,
        0.055,
        0.09,
        0.135,
    ),
    "co2": (
        0.185,
        0.14,
        0.091,
        0.062,
        0.04,
        0.04,
        0.04,
        0.04,
        0.04,
        0.04,
        0.108,
        0.172,
    ),
}

# Emission factors, which config files do not include: the scale factor for metered gas, then kg
# of CO2 per kWh of gas and per kWh of the gas-only baseline building.
EMISSION_FACTORS = {
    "gas_scale": 0.67,
    "gas_kg_per_kwh": 0.182,
    "baseline_kg_per_kwh": 0.202,
}
