(6371.009 * atan2(
    sqrt(pow(cos(radians($2.latitude)) * sin(radians($2.longitude - $1.longitude)), 2)
       + pow(cos(radians($1.latitude)) * sin(radians($2.latitude))
           - sin(radians($1.latitude)) * cos(radians($2.latitude)) * cos(radians($2.longitude - $1.longitude)), 2)),
    sin(radians($1.latitude)) * sin(radians($2.latitude))
       + cos(radians($1.latitude)) * cos(radians($2.latitude)) * cos(radians($2.longitude - $1.longitude))))
