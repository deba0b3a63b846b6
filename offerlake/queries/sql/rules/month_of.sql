strftime($1, '%Y-%m')
