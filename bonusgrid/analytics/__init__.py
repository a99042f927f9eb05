"""Reports and audits on market history, sales areas and stored bonuses."""
