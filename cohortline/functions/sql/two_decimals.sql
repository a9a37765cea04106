-- A double is taken as the decimal number that it prints as, and a tie goes to the even digit.
list_transform(
    [try_cast($cell::VARCHAR AS DECIMAL(35, 20)) * 100],
    lambda n: if(abs(n) % 2 = 0.5, trunc(n), round(n))::DOUBLE / 100
)[1]
