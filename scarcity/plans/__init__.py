"""Query plans: staging, enrichment, reports, profiles and checks, each a
function of DataFrames."""
