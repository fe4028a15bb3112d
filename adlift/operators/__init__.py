"""Table operators: warehouse build, attribution, exposure experiments,
modelling and data quality."""
