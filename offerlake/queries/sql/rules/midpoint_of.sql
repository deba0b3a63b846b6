CASE WHEN $1.pay_from = floor($1.pay_from) AND $1.pay_to = floor($1.pay_to)
     THEN trunc(($1.pay_from + $1.pay_to) / 2)
     ELSE round(($1.pay_from + $1.pay_to) / 2)
END
