"""The graduate-outcome survey model: measures, rollups, reports, audits and marts."""
