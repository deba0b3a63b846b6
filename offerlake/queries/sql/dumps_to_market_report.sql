SELECT * EXCLUDE (selection) FROM chart_values WHERE selection = 'dumps'
